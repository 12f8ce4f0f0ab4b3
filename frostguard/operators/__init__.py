"""DataFrame operators: splits, vocabularies, features, the forest and reading reports."""

"""How far the word use of each source lies from that of the others in its language.

For every language a CountVectorizer keeps the terms that enough documents
hold and turns each document into a sparse vector of counts.  The vectors are
summed per source.  Two sources are compared over all kept terms, but only
terms that either of them uses are looked at: terms that a source uses and
the other doesn't are counted by how often they occur, terms that both use
are joined, and all others add the same amount each.
"""

from __future__ import annotations

from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from frostguard.llm.words import lower_ascii
from frostguard.workspace import job_dir

#: What stands between terms: every ASCII sign but letters.
SEPARATORS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
#: Shares are whole billionths.
SCALE = 1_000_000_000
#: Smaller counts can be multiplied by the scale as longs.
LARGEST_COUNT = 2**63 // SCALE
GROUP = ["lang", "source"]
#: Folders that the languages are dealt to.
LANGUAGE_FOLDERS = 256


def term_share(count: Column, total: Column, terms: Column) -> Column:
    """The smoothed share of a term in billionths, from 1."""
    part, whole = count + 2, total + 2 * terms
    # Whole numbers are much faster; decimals hold the product whatever the counts.
    exact = F.call_function("div", part.cast("decimal(28,0)") * F.lit(SCALE), whole.cast("decimal(28,0)"))
    return F.lit(1) + F.when(part < LARGEST_COUNT, F.call_function("div", part * F.lit(SCALE), whole)).otherwise(exact)


def divergence(p: Column, q: Column) -> Column:
    """The squared gap of two shares by their sum, rounded down."""
    return F.call_function("div", (p - q) * (p - q), p + q)


def _language_counts(spark: SparkSession, docs: DataFrame, min_docs: int) -> DataFrame:
    """source, place, term and n of one language's documents: how often each source uses each kept term."""
    texts = docs.select("source", F.split("terms", " ").alias("terms"))
    model = CountVectorizer(inputCol="terms", outputCol="counts", minDF=min_docs, vocabSize=2**31 - 1).fit(texts)
    vocabulary = spark.createDataFrame(list(enumerate(model.vocabulary)), "place int, term string")
    vectors = model.transform(texts).select("source", F.unwrap_udt("counts").alias("counts"))
    used = vectors.select("source", F.inline(F.arrays_zip("counts.indices", "counts.values")).alias("place", "n"))
    sums = used.groupBy("source", "place").agg(F.sum(F.col("n").cast("long")).alias("n"))
    return sums.join(vocabulary, "place").where("term != ''").select("source", "place", "term", "n")


def count_terms(spark: SparkSession, docs: DataFrame, min_docs: int, path: str) -> DataFrame:
    """lang, source, term, its number and n for the terms that at least ``min_docs`` documents of the language hold.

    The texts are cut into terms once and written under ``path``, where each
    language can be read without the others.  Then one language is counted
    after another.
    """
    folder = F.pmod(F.xxhash64("lang"), F.lit(LANGUAGE_FOLDERS)).cast("int").alias("folder")
    # Every document also holds the empty term, so that there is always one to keep; it is not counted.
    terms = F.concat(F.regexp_replace(lower_ascii(F.col("text")), SEPARATORS, " "), F.lit(" ")).alias("terms")
    docs.select("lang", "source", terms, folder).write.partitionBy("folder").parquet(f"{path}/terms")
    cut = spark.read.schema("lang string, source string, terms string, folder int").parquet(f"{path}/terms")
    counts = "lang string, source string, term_id long, term string, n long"
    spark.createDataFrame([], counts).write.parquet(f"{path}/counts")
    sizes = cut.groupBy("lang", "folder").agg(F.count("*").alias("n")).where(F.col("n") >= min_docs).collect()
    for i, row in enumerate(sorted(sizes)):
        # Languages may share a folder.
        own = cut.where((F.col("folder") == row["folder"]) & (F.col("lang") == row["lang"]))
        term_id = (F.lit(i * 2**31) + F.col("place")).cast("long").alias("term_id")
        _language_counts(spark, own, min_docs).select(
            F.lit(row["lang"]).alias("lang"), "source", term_id, "term", "n"
        ).write.mode("append").parquet(f"{path}/counts")
    return spark.read.schema(counts).parquet(f"{path}/counts")


def _pair_values(groups: DataFrame, shares: DataFrame) -> DataFrame:
    """lang, source, item and value for every two sources of a language."""
    side = lambda df, name, key: df.select(key, *[F.col(c).alias(f"{name}_{c}") for c in df.columns if c != key])
    pairs = side(groups, "a", "lang").join(side(groups, "b", "lang"), "lang").where("a_group < b_group")
    # Terms of one source, as if the other never used them: equal counts give equal values.
    levels = shares.groupBy("group", "p").agg(F.count("*").alias("terms")).join(groups.select("group", "lang"), "group")
    others = side(groups.select("lang", "group", "unused"), "b", "lang")
    against = levels.join(others, "lang").where("group != b_group").groupBy("group", "b_group").agg(
        F.sum(F.col("terms") * divergence(F.col("p"), F.col("b_unused"))).alias("alone")
    )
    uses = shares.select("term_id", "group", "p", "unused")
    shared = side(uses, "a", "term_id").join(side(uses, "b", "term_id"), "term_id").where("a_group < b_group")
    a, b, a0, b0 = (F.col(c) for c in ("a_p", "b_p", "a_unused", "b_unused"))
    # What both use was counted above as if only one did.
    more = divergence(a, b) - divergence(a, b0) - divergence(a0, b) + divergence(a0, b0)
    both = shared.groupBy("a_group", "b_group").agg(F.sum(more).alias("both"))
    forth = against.select(F.col("group").alias("a_group"), "b_group", F.col("alone").alias("forth"))
    back = against.select(F.col("b_group").alias("a_group"), F.col("group").alias("b_group"), F.col("alone").alias("back"))
    key = ["a_group", "b_group"]
    unused = F.when(F.col("a_kept") > 0, (F.col("a_kept") - F.col("a_used") - F.col("b_used")) * divergence(a0, b0))
    found = pairs.join(forth, key, "left").join(back, key, "left").join(both, key, "left")
    parts = [F.coalesce(c, F.lit(0)) for c in (F.col("forth"), F.col("back"), F.col("both"), unused)]
    value = (parts[0] + parts[1] + parts[2] + parts[3]).alias("value")
    rows = found.select("lang", "a_source", "b_source", value)
    both_ways = F.array(*[
        F.struct(F.col(x).alias("source"), F.col(y).alias("item")) for x, y in (("a_source", "b_source"), ("b_source", "a_source"))
    ])
    return rows.select("lang", F.inline(both_ways), "value")


def source_divergence(spark: SparkSession, docs: DataFrame, min_docs: int = 10, top_terms: int = 10) -> DataFrame:
    """Compare the sources of each language, and name the terms that set a source apart from its language.

    NULL text, lang and source count as ''.  Terms are runs of letters, only
    A-Z in lower case; those in fewer than ``min_docs`` documents of a language
    are not kept.  Returns lang, source, part, item, value and rank.  Part
    'pair' has every other source of the language with the divergence of both;
    part 'term' has up to ``top_terms`` terms that the source uses more than
    its language does.  Ranks go by falling value, then by item.  Repeated rows
    count as often as they come, and an empty table gives no rows.

    The vectorizer holds one language's kept terms on the driver at a time;
    counts and comparisons stay with the executors.
    """
    docs = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    path = job_dir(spark, "source_divergence")
    counts = count_terms(spark, docs, min_docs, path)
    kept = counts.groupBy("lang").agg(F.count_distinct("term_id").alias("kept"), F.sum("n").alias("lang_total"))
    used = counts.groupBy(*GROUP).agg(F.count("*").alias("used"), F.sum("n").alias("total"))
    groups = docs.select(*GROUP).distinct().join(used, GROUP, "left").join(kept, "lang", "left").na.fill(0)
    share = lambda n, total: term_share(n, F.col(total), F.col("kept"))
    unused = F.when(F.col("kept") > 0, share(F.lit(0).cast("long"), "total"))
    # Written, so that every use sees the same numbers.
    groups.select("*", unused.alias("unused"), F.monotonically_increasing_id().alias("group")).write.parquet(f"{path}/groups")
    groups = spark.read.parquet(f"{path}/groups")
    shares = counts.join(groups, GROUP).withColumn("p", share(F.col("n"), "total"))
    pairs = _pair_values(groups.select(*GROUP, "group", "kept", "used", "unused"), shares)

    whole = counts.groupBy("term_id").agg(F.sum("n").alias("lang_n"))
    own = shares.join(whole, "term_id").withColumn("q", share(F.col("lang_n"), "lang_total")).where("p > q")
    terms = own.select(*GROUP, F.col("term").alias("item"), divergence(F.col("p"), F.col("q")).alias("value"))

    order = Window.partitionBy(*GROUP).orderBy(F.desc("value"), "item")
    ranked = lambda rows, part: rows.withColumn("rank", F.row_number().over(order)).select(
        *GROUP, F.lit(part).alias("part"), "item", F.col("value").cast("long").alias("value"), "rank"
    )
    return ranked(pairs, "pair").unionByName(ranked(terms, "term").where(F.col("rank") <= top_terms))

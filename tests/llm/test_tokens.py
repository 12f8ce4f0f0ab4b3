import random
from collections import defaultdict

import numpy as np
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from frostguard.llm.bpe_transducer import transducer
from frostguard.llm.packing import pack_documents
from frostguard.llm.piece_codec import encode_pieces, piece_codec
from frostguard.llm.token_counts import count_tokens, token_count

SIGNS = ["'s", "'ll", "the", " and", "  ", "\n", "\t", "é", "12", "²", "!", "中", "́", "\x1c", "\x00", "<|endoftext|>", "Zq"]


def made_up(n, length, seed=1):
    draw = random.Random(seed)
    return ["".join(draw.choices(SIGNS, k=draw.randrange(length))) for _ in range(n)]


def test_counts_equal_the_library_in_any_chunks(byte_bpe):
    library, machine = Tokenizer.from_str(byte_bpe), transducer(byte_bpe)
    texts = made_up(2000, 60)
    want = [len(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)]
    for chunk in (7, 50, 1 << 16):
        assert count_tokens(machine, texts, chunk).tolist() == want


def test_counts_of_odd_rows(odd_docs, no_docs, byte_bpe, spark):
    library = Tokenizer.from_str(byte_bpe)
    got = odd_docs.select("text", token_count(spark, F.col("text"), byte_bpe).alias("n")).collect()
    assert [r["n"] for r in got] == [len(library.encode(r["text"] or "", add_special_tokens=False).ids) for r in got]
    assert no_docs.select(token_count(spark, F.col("text"), byte_bpe)).count() == 0


def test_packing_puts_every_id_in_one_place(odd_docs, no_docs, byte_bpe):
    library = Tokenizer.from_str(byte_bpe)
    docs = odd_docs.dropDuplicates(["doc_id"])
    ids = {r["doc_id"]: [*library.encode(r["text"] or "", add_special_tokens=False).ids, 0] for r in docs.collect()}
    pieces, sequences = defaultdict(dict), defaultdict(list)
    for p in pack_documents(docs, byte_bpe, 256).collect():
        pieces[p["doc_id"]][p["start"]] = np.frombuffer(p["ids"], "<u4").tolist()
        sequences[p["sequence_id"]].append((p["offset"], p["length"]))
        assert p["doc_tokens"] == len(ids[p["doc_id"]])
    assert {d: [i for s in sorted(parts) for i in parts[s]] for d, parts in pieces.items()} == ids
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 256 and end & (end - 1) == 0
    assert pack_documents(no_docs, byte_bpe).count() == 0


def test_pieces_equal_sentencepiece_and_come_back(odd_docs, no_docs, piece_model):
    library, codec = sentencepiece.SentencePieceProcessor(model_proto=piece_model), piece_codec(piece_model)
    texts = made_up(2000, 40, 2)
    ids = codec.encode(texts)
    assert [i.tolist() for i in ids] == library.encode(texts)
    assert codec.decode(ids) == [library.decode(i.tolist()) for i in ids]
    rows = encode_pieces(odd_docs, piece_model).collect()
    assert len(rows) == odd_docs.count() and all(r["round_trip"] for r in rows)
    assert encode_pieces(no_docs, piece_model).count() == 0


def swapped_halves(signs):
    """Two different made-up words of 1,024 signs whose sums of weighted signs agree for every base modulo 2^64."""
    word = [0]
    while len(word) < 1024:
        word += [1 - i for i in word]
    return "".join(signs[i] for i in word), "".join(signs[1 - i] for i in word)


def test_long_words_are_told_apart(spark, byte_bpe):
    from frostguard.llm.near_dedup import near_duplicates

    library, machine = Tokenizer.from_str(byte_bpe), transducer(byte_bpe)
    texts = [*swapped_halves("ab"), *swapped_halves("aé")]
    want = [library.encode(t, add_special_tokens=False).ids for t in texts]
    assert count_tokens(machine, texts, 1 << 16).tolist() == list(map(len, want))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    ids = defaultdict(dict)
    for p in pack_documents(docs, byte_bpe, 1024).collect():
        ids[p["doc_id"]][p["start"]] = np.frombuffer(p["ids"], "<u4").tolist()
    assert [[i for s in sorted(ids[d]) for i in ids[d][s]] for d in range(4)] == [[*w, 0] for w in want]
    around = spark.createDataFrame([(i, f"one two three four {t}") for i, t in enumerate(texts)], "doc_id long, text string")
    assert near_duplicates(around).select("class_id").distinct().count() == 4

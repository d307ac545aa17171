"""Document operators against brute force and the tokenizer libraries."""

from __future__ import annotations

import os
import random
import re
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from flowdeck.llm.bpe_codec import decode_ids, default_vocabulary, encode_texts
from flowdeck.llm.lexicon import Lexicon, compile_lexicon
from flowdeck.llm.minhash_dedup import BLOCK, link_documents, part_gatherings
from flowdeck.llm.quality_classifier import PASSAGE, describe, fit_quality, score_quality
from flowdeck.llm.quality_rules import judge_quality
from flowdeck.llm.source_mix import mix_sources, range_of, source_targets, with_draws
from flowdeck.llm.token_counts import count_tokens
from flowdeck.llm.workers import slices

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def runs(words, width=5):
    return {tuple(words[i:i + width]) for i in range(len(words) - width + 1)} or ({tuple(words)} if words else set())


def alike(a, b):
    return bool(a and b) and len(a & b) >= 0.75 * len(a | b)


def test_near_duplicate_documents(docs, no_docs, texts):
    sets = {i: runs(WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))) for i, text in texts.items()}
    root = {i: i for i in sets}
    for _ in sets:
        for i in sets:
            root[i] = min([root[i], *(root[j] for j in sets if alike(sets[i], sets[j]))])
    found = {row.doc_id: (row.n_shingles, row.component_id, row.kept) for row in link_documents(docs).collect()}
    assert found == {i: (len(sets[i]), root[i], root[i] == i) for i in sets}
    assert link_documents(no_docs).count() == 0
    twice = link_documents(docs.unionByName(docs).unionByName(docs.withColumn("doc_id", F.lit(None).cast("long"))))
    assert twice.where("doc_id IS NULL AND kept").count() == len(texts)
    assert {(r.doc_id, r.component_id) for r in twice.where("doc_id IS NOT NULL").collect()} == set(root.items())


def test_pages_of_one_template(spark):
    """Made-up pages that share half of their words, some of them near copies of one another."""
    draw = random.Random(9)
    template = " ".join(f"menu{k}" for k in range(40))
    texts = {i: f"{template} " + " ".join(f"w{draw.randrange(5000)}" for _ in range(40)) for i in range(2 * BLOCK)}
    for i in range(3, 2 * BLOCK, 40):  # one page again and again, with another last word
        texts[i] = re.sub(r"\S+$", f"end{i}", texts[3])
    for i in range(5, 2 * BLOCK, 100):
        texts[i + 1] = texts[i].replace("menu20", "other")
    sets = {i: runs(text.split()) for i, text in texts.items()}
    root = dict.fromkeys(texts)
    for i in texts:
        root[i] = next((root[j] for j in range(i) if root[j] == j and alike(sets[i], sets[j])), i)
    pages = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    assert {row.doc_id: row.component_id for row in link_documents(pages).collect()} == root
    # Only pages with a near copy are left to compare, however many share the template.
    left = part_gatherings(pages.select(F.col("doc_id").alias("id"), F.lit(0).cast("long").alias("gathering"), "text"), 75)
    alone = sum(count == 1 for count in Counter(root.values()).values())
    assert len(texts) - alone <= left.count() <= len(texts) - alone + 10


def test_quality_counts(docs, no_docs, texts):
    for row in judge_quality(docs).collect():
        text = texts[row.doc_id] or ""
        words = WORD.findall(text)
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        often = Counter(windows)
        covered = {k for i, each in enumerate(windows) if often[each] > 1 for k in range(i, i + 8)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)),
            len(covered))
        assert row.base_failed == (len(words) < 20 or 100 * len(covered) > 30 * len(words))
        assert not (row.kept and row.base_failed)
        assert row.kept or row.base_failed or row.quality < 0.5
    assert judge_quality(no_docs).count() == 0


def test_codec_agrees_with_the_library(spark, docs, no_docs, texts):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    vocabulary = default_vocabulary(spark)
    for row in decode_ids(encode_texts(docs.withColumn("ids", F.lit("clash")), vocabulary), vocabulary).collect():
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.ids == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)
    assert encode_texts(no_docs, vocabulary).count() == 0


def test_lexicon_round_trip():
    entries = {word: np.arange(len(word), dtype=np.int32).tobytes() for word in ("a", "car", "cars", "star", "stars", "é")}
    lexicon = Lexicon(compile_lexicon(entries))
    assert {word: lexicon.find(word) for word in entries} == entries
    assert [lexicon.find(word) for word in ("", "c", "carss", "x")] == [None] * 4


def test_token_counts_agree_with_the_library(docs, no_docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    for row in count_tokens(docs, path).collect():
        text = texts[row.doc_id] or ""
        assert (row.n_bytes, row.n_tokens) == (len(text.encode()), len(library.encode(text)))
    assert count_tokens(no_docs, path).count() == 0


def test_source_targets_stop_at_their_limit(spark):
    sources = spark.createDataFrame([("a", 100), ("b", 1000), ("c", 1000), (None, 0)], "source string, source_size long")
    # 3150 words by weights 5, 2, 1, 5: a and the empty source stop at 200 and 0, then b at 2000.
    found = {row.source: round(row.target, 6) for row in source_targets(sources).collect()}
    assert found == {"a": 200, "b": 1966.666667, "c": 983.333333, None: 0}


def test_mix_repeats_whole_documents(docs, no_docs, texts):
    taken = Counter(row.doc_id for row in mix_sources(docs).collect())
    assert max(taken.values()) <= 2
    assert taken == Counter(row.doc_id for row in mix_sources(docs.repartition(5)).collect())
    total = sum(len(WORD.findall(text or "")) for text in texts.values())
    mixed = sum(count * len(WORD.findall(texts[i] or "")) for i, count in taken.items())
    assert abs(mixed - 1.5 * total) <= 4 * 15_000  # at most half of the longest document per source
    assert mix_sources(no_docs).count() == 0
    clash = docs.withColumns({"target": F.lit(1), "_key": F.lit(2), "copies": F.lit(3), "source_size": F.lit(4)})
    assert taken == Counter(row.doc_id for row in mix_sources(clash).where("target + _key + copies + source_size = 10").collect())


def test_ranges_stay_small_for_poor_documents(spark):
    poor = spark.range(100_000).select(F.col("id").alias("doc_id"), F.lit("s").alias("source"), F.lit("a b c").alias("text"))
    largest = with_draws(poor).groupBy(range_of("_key")).count().agg(F.max("count")).first()[0]
    assert largest < 100


def test_classifier_learns_from_document_labels(docs, no_docs, texts):
    labelled = docs.where("length(text) > 50").select("text", F.lit(1).alias("label"))
    junk = labelled.select(F.regexp_replace("text", " ", "%%% ").alias("text"), F.lit(0).alias("label"))
    model = fit_quality(labelled.unionByName(junk))
    both = labelled.unionByName(junk).withColumn("right", F.col("label"))
    assert score_quality(both, model).where("(score >= 0.5) <> (right = 1)").count() <= 2
    assert score_quality(docs, model).where("score BETWEEN 0 AND 1").count() == len(texts)
    assert fit_quality(no_docs.select("text", F.lit(1).alias("label"))) is None
    assert score_quality(docs, None).where("score = 0.5").count() == len(texts)


def test_long_words_are_encoded_in_time(spark):
    """Made-up words around and far above the length from which words are merged one by one."""
    draw = random.Random(6)
    words = ["".join(draw.choices("abcdeé", k=size)) for size in (300, 511, 512, 513, 700, 5000)] + ["ab" * 300_000, "z" * 100_000]
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    frame = spark.createDataFrame(list(enumerate(words)), "doc_id long, text string")
    start = time.monotonic()
    for row in encode_texts(frame, default_vocabulary(spark)).collect():
        assert row.ids == library.encode(words[row.doc_id], add_special_tokens=False).ids
    assert time.monotonic() - start < 60


def test_long_texts_are_described_in_stretches():
    text = "Plain words, and more of them.\n" * 300_000
    passages, counts = describe(["short", text, None])
    assert counts.tolist() == [1, -(-len(text) // PASSAGE), 1] and len(passages) == counts.sum()
    assert np.allclose(passages[5], describe([text[4 * PASSAGE:5 * PASSAGE]])[0][0], atol=0.05)


def test_slices_hold_few_bytes():
    texts = ["a" * 50, None, "b" * 500, "c", "", *["d" * 30] * 9]
    parts = list(slices(pa.RecordBatch.from_pydict({"text": texts}), rows=4, size=100))
    assert [text for part in parts for text in part.column("text").to_pylist()] == texts
    assert all(part.num_rows <= 4 and (part.num_rows == 1 or sum(len(text or "") for text in part.column("text").to_pylist()) <= 100)
               for part in parts)

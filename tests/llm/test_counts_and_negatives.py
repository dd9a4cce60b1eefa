"""Source divergence, token counts and hard negatives against plain versions. All texts are made up."""

import os
import random
import re
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from channel_analytics.llm import divergence, negatives, token_counts
from channel_analytics.llm.workspace import sampled

DOCS = "doc_id long, text string, lang string, source string, term string, n long, counts string, label string"


def documents(spark, rows):
    """Rows of (text, lang, source) with numbers, and with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, *r, "clash", 1, "clash", None) for i, r in enumerate(rows)], DOCS)


def audited(rows, least, top):
    """The whole report by its definition."""
    def lower(text):
        return re.sub("[A-Z]", lambda m: m[0].lower(), text)

    counts, spread, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        text, lang, source = text or "", lang or "", source or ""
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower(text))
        sources[lang].add(source)
        counts[lang, source].update(terms)
        spread[lang].update(set(terms))
    out = set()
    for lang, names in sources.items():
        kept = [t for t, n in spread[lang].items() if n >= least]

        def shares(found, kept=kept):
            n = sum(found[t] for t in kept)
            return {t: 1 + 10**9 * (found[t] + 2) // (n + 2 * len(kept)) for t in kept}

        def gap(p, q):
            return (p - q) ** 2 // (p + q)

        whole = shares(sum((counts[lang, s] for s in names), Counter()))
        p = {s: shares(counts[lang, s]) for s in names}
        for s in names:
            pairs = sorted((-sum(gap(p[s][t], p[o][t]) for t in kept), o.encode()) for o in names - {s})
            own = sorted((-gap(p[s][t], whole[t]), t.encode()) for t in kept if counts[lang, s][t] and p[s][t] > whole[t])
            for part, ranked in (("pair", pairs), ("term", own[:top])):
                out |= {(lang, s, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(ranked)}
    return out


def made_up_documents():
    dice = random.Random(4)
    words = [f"{a}{b}" for a in ("be", "Co", "dé", "Fu", "ñ", "👀", "k") for b in ("ra", "TI", "lo", "ß", "")]
    rows = [
        (" 7-_".join(dice.choices(words, range(1, 36), k=dice.randint(0, 60))), dice.choice(["en", "de", None]), dice.choice(["a", "b", "B", "é", None]))
        for _ in range(150)
    ]
    return [*rows, (None, "en", "silent"), ("", "fr", "alone"), ("once", "pt", "x"), ("twice", "pt", "y"), ("word " * 3000, "en", "a")]


def test_source_divergence_equals_its_definition(spark):
    rows = made_up_documents()
    table = documents(spark, rows)
    got = [tuple(r) for r in divergence.audit_sources(table, least_documents=4, top_terms=3).collect()]
    assert len(got) == len(set(got)) and set(got) == audited(rows, 4, 3)


def test_many_small_runs_and_batches_change_nothing(spark, monkeypatch):
    rows = made_up_documents()
    table = documents(spark, rows).repartition(7)
    size = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 5)
    try:
        got = {tuple(r) for r in divergence.audit_sources(table, least_documents=4, top_terms=3).collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
    assert got == audited(rows, 4, 3)


def test_shares_do_not_overflow():
    counts, total = np.array([0, 3, 10**13, 9 * 10**14]), np.array([10**15])
    assert divergence.shares(counts, total).tolist() == [1 + 10**9 * (int(c) + 2) // 10**15 for c in counts]


@pytest.fixture(scope="module")
def definition():
    return Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(encoding="utf-8")


def test_token_counts_equal_the_library(spark, definition):
    dice = random.Random(5)
    letters = "aabcdeeéfghiIİjkKlmnoößπΣς'’.,-0123½ \t\n\x1c ́👀한"
    texts = [None, "", " \n ", "It's <|endoftext|>we'LL<|startoftext|> <|ENDOFTEXT|>", "a" * 5001, "".join(dice.choices("abcdefgh", k=4500))]
    texts += ["".join(dice.choices(letters, k=dice.randint(1, 300))) for _ in range(300)] + ["the cat " * 1500, "x " * 1_100_000]
    got = {r.doc_id: r for r in token_counts.count_tokens(documents(spark, [(t, "en", "s") for t in texts]), definition).collect()}
    known = Tokenizer.from_str(definition).encode_batch([t or "" for t in texts], add_special_tokens=False)
    assert [got[i].n_tokens for i in range(len(texts))] == [len(k.ids) for k in known]
    assert [got[i].n_bytes for i in range(len(texts))] == [len((t or "").encode()) for t in texts]
    assert [i for i in got if got[i].over_limit] == [i for i in got if got[i].n_tokens > 2048]


def mined(rows):
    """Hard negatives of every anchor, by sorting all rows."""
    usable = [(i, v, label) for i, v, label, _ in rows if label is not None and v and all(x is not None and np.isfinite(x) for x in v)]
    out = set()
    for anchor, a, mine in usable:
        if anchor % 5:
            continue
        near = sorted(
            (-sum(int(np.floor(256 * x)) * int(np.floor(256 * y)) for x, y in zip(a, v, strict=True)), i, label)
            for i, v, label in usable if i != anchor and len(v) == len(a)
        )
        for score, positive, _ in [n for n in near if n[2] == mine][:5]:
            hard = [n for n in near if n[2] != mine and -30 * score <= -100 * n[0] <= -90 * score][:10]
            out |= {(anchor, positive, k + 1, i, -score, -s) for k, (s, i, _) in enumerate(hard)}
    return out


def test_hard_negatives_equal_all_rows(spark, monkeypatch):
    dice = np.random.default_rng(6)
    x = np.round(dice.normal(size=(260, 6)) + 2 * np.eye(6)[np.arange(260) % 6], 1)
    x[200:230] = x[7]
    vectors = [*x.tolist(), *dice.normal(size=(20, 3)).tolist(), None, [None] * 6, [float("nan")] * 6, [float("inf")] * 6, [0.0] * 6]
    rows = [(i, v, None if i == 33 else i % 4, "clash") for i, v in enumerate(vectors)]
    table = spark.createDataFrame([*rows, rows[5], rows[8]], "vec_id long, embedding array<double>, label int, cluster string")
    expected = mined(rows)
    assert len(expected) > 500
    got = [tuple(r) for r in negatives.mine_hard_negatives(table, F.col("vec_id") % 5 == 0).collect()]
    assert len(got) == len(set(got)) and set(got) == expected
    # Small blocks cut every cluster and list into several.
    for name, value in {"ANCHOR_BLOCK": 5, "CANDIDATE_CELLS": 300, "ANCHORS_PER_CLUSTER": 12}.items():
        monkeypatch.setattr(negatives, name, value)
    assert {tuple(r) for r in negatives.mine_hard_negatives(table, F.col("vec_id") % 5 == 0).collect()} == expected


def test_a_walk_stops_early_and_stays_exact(monkeypatch):
    """Anchors in one direction settle before the end of a list that goes on in all others."""
    import pyarrow as pa

    scored = []
    monkeypatch.setattr(negatives, "_scores", lambda a, x, real=negatives._scores: scored.append(len(a) * len(x)) or real(a, x))
    monkeypatch.setattr(negatives, "STEP", 50)
    dice = np.random.default_rng(7)
    x = np.floor(256 * dice.normal(size=(3000, 4)))
    a = np.floor(5000 * np.array([[1, 0.01, 0, 0], [1, 0, 0.01, 0]]))
    band = [{"band": 0, "low": -negatives.ANY, "high": negatives.ANY}]
    anchors = pa.table({"id": [-1, -2], "label": [1, 1], "vector": a.astype(int).tolist(), "bands": [band, band]})
    found = negatives._walk(5, True)(anchors, pa.table({"id": range(3000), "label": [1] * 3000, "vector": x.astype(int).tolist()}))
    assert found["id"].to_pylist() == [i for row in a for i in np.argsort(-(x @ row), kind="stable")[:5].tolist()]
    assert sum(scored) < 0.2 * 2 * 3000


def test_empty_tables(spark, definition):
    none = documents(spark, [("x", "en", "s")]).filter("false")
    assert divergence.audit_sources(none).count() == 0
    assert token_counts.count_tokens(none, definition).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert negatives.mine_hard_negatives(vectors, F.lit(True)).count() == 0


def test_samples_do_not_depend_on_the_partitioning(spark):
    few, many = spark.range(20_000).repartition(3), spark.range(20_000).repartition(50)
    picked = {r.id for r in sampled(few, "id", 500).collect()}
    assert 400 < len(picked) < 600 and picked == {r.id for r in sampled(many, "id", 500).collect()}
    assert sampled(few, "id", 20_000).count() == 20_000

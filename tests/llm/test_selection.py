"""Mixing to target shares and balanced shards."""

from __future__ import annotations

import random

import pytest

from corpus_pipeline import identify_language
from silverline.llm.mixing import draw_by_rate, fit_domains, mix_to_targets, predict_domains
from silverline.llm.sharding import balanced_shards, equal_text_links, shard_documents
from tests.llm.corpus import documents, sentence, texts


def test_shards_are_even_and_keep_links(spark):
    rows = texts() + ["same text"] * 40
    docs = documents(spark, rows)
    got = shard_documents(docs, n_shards=5).collect()
    assert sorted(r.doc_id for r in got) == list(range(len(rows)))
    shards = {}
    for r in got:
        shards.setdefault(r.shard, []).append(r.slot)
    assert max(map(len, shards.values())) - min(map(len, shards.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in shards.values())
    small = {r.shard for r in got if rows[r.doc_id] == rows[0]}
    assert len(small) == 1
    large = {r.shard for r in got if r.text == "same text"}
    assert len(large) <= 3


def test_shards_of_odd_inputs(spark):
    ids = spark.range(7)
    links = equal_text_links(documents(spark, [None, "", None]))
    assert links.count() == 0
    assert sorted(r.shard for r in balanced_shards(ids, links, 10).collect()) == list(range(7))
    assert balanced_shards(ids.where("false"), links, 3).count() == 0


def test_mix_meets_targets(spark):
    rng = random.Random(2)
    marks = {"good": "", "bad": "awful nasty", "plain": "calm"}
    kinds = [rng.choice(["good", "good", "bad", "plain"]) for _ in range(400)]
    rows = [f"{sentence(rng, 30)} {marks[k]}" for k in kinds] + [None, ""]
    docs = documents(spark, rows)
    labelled = spark.createDataFrame([*[(k, d) for k, d in enumerate(kinds) if k % 2], (0, None), (None, "good")], "id bigint, domain string")
    model = fit_domains(docs, labelled)
    assert model.domains == ["bad", "good", "plain"]
    predicted = predict_domains(docs, model).checkpoint()
    rated = mix_to_targets(predicted, model.domains, {"good": 0.8, "plain": 0.2})
    rates = rated.collect()
    assert len(rates) == len(rows) and all(r.rate >= 0 for r in rates)
    tokens = [sum(r.rate * r.n_tokens * r.posteriors[k] for r in rates) for k in range(3)]
    shares = [t / sum(tokens) for t in tokens]
    assert abs(shares[0]) < 0.02 and abs(shares[1] - 0.8) < 0.03 and abs(shares[2] - 0.2) < 0.03
    kept = {r.doc_id for r in draw_by_rate(docs, rated).collect()}
    bad = [k for k, kind in enumerate(kinds) if kind == "bad"]
    assert sum(k in kept for k in bad) <= 0.03 * len(bad)


@pytest.mark.parametrize("n_poor", [2, 20])
def test_scarce_domains_do_not_shrink_the_main_one(spark, n_poor):
    """0.1 % and 1 % of poor text, and as much toxic text."""
    chances = {"good": [0.998, 0.001, 0.001], "poor": [0.04, 0.95, 0.01], "toxic": [0.04, 0.01, 0.95]}
    kinds = ["poor"] * n_poor + ["toxic"] * n_poor + ["good"] * (2000 - 2 * n_poor)
    predicted = spark.createDataFrame([(k, 100, chances[kind]) for k, kind in enumerate(kinds)],
                                      "doc_id bigint, n_tokens bigint, posteriors array<double>")
    rated = mix_to_targets(predicted, list(chances), {"good": 0.95, "poor": 0.05})
    kept = [kinds[r.doc_id] for r in draw_by_rate(predicted, rated).collect()]
    assert (kept.count("good"), kept.count("poor"), kept.count("toxic")) == (2000 - 2 * n_poor, n_poor, 0)


def test_rare_domain_is_recognised(spark):
    """1 % of the labels are toxic, and the sample is far smaller than the table."""
    rng = random.Random(3)
    toxic = set(range(0, 6000, 100))
    docs = documents(spark, [f"{sentence(rng, 20)} {'awful nasty' if k in toxic else ''}" for k in range(6000)])
    labelled = docs.selectExpr("doc_id", "if(doc_id % 100 = 0, 'toxic', 'good')")
    model = fit_domains(docs, labelled, sample_rows=300)
    predicted = predict_domains(docs, model).checkpoint()
    kept = {r.doc_id for r in draw_by_rate(docs, mix_to_targets(predicted, model.domains, {"good": 1.0})).collect()}
    assert len(kept & toxic) <= 1 and len(kept - toxic) >= 5930


def test_mix_without_labels_or_rows(spark):
    docs = documents(spark)
    nothing = spark.createDataFrame([], "id bigint, domain string")
    model = fit_domains(docs, nothing)
    assert {r.rate for r in mix_to_targets(predict_domains(docs, model), model.domains, {"good": 1.0}).collect()} == {1.0}
    empty = predict_domains(documents(spark, []), model)
    assert mix_to_targets(empty, model.domains, {"": 1.0}).count() == 0


def test_unlabelled_corpus_is_kept(spark):
    docs = documents(spark, ["some text", None, "12 - 34", "", "été"]).selectExpr("doc_id", "text", "cast(null as string) lang")
    got = identify_language(spark, docs, "").collect()
    assert sorted((r.doc_id, r.lang) for r in got) == [(0, None), (4, None)]

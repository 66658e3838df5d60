"""The corpus pipeline from its input tables to shards."""

from __future__ import annotations

import random

import corpus_pipeline
from silverline.llm.sharding import balanced_shards, shard_documents, shared_line_links
from silverline.session import scratch_dir
from tests.llm.corpus import documents, sentence


def test_all_stages(spark):
    """Every stage takes out what it should and leaves the other documents and their columns alone."""
    rng = random.Random(11)
    line = sentence(rng, 12)
    plain = [sentence(rng, 80) for _ in range(300)]
    linked = [f"{sentence(rng, 60)}\n{line}\n{sentence(rng, 60)}" for _ in range(6)]
    toxic = [f"{sentence(rng, 30)} {' '.join(rng.choices(['awful', 'nasty', 'vile', 'rotten'], k=15))}" for _ in range(60)]
    passage = sentence(rng, 40)
    rows = plain + linked + toxic + [plain[0], plain[1].replace(" ", "\n", 1), f"{sentence(rng, 60)} {passage}", "12 - 34", None]
    first_odd = len(plain + linked + toxic)
    folder = scratch_dir(spark, "test-pipeline")
    docs = documents(spark, rows).selectExpr(
        "doc_id", "text", "if(doc_id % 5 = 0, null, 'xx') lang", "source", "concat('s', doc_id) score", "concat('p', doc_id) lang_pred")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([("b1", passage)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([(k, int(not is_toxic), int(is_toxic)) for k in range(0, first_odd, 2)
                           for is_toxic in [k >= len(plain + linked)]], "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    clean = set(range(len(plain + linked)))
    assert set(got) >= clean and len(set(got) - clean) <= 2 and max(got) < first_odd
    assert all((r.text, r.lang, r.score, r.lang_pred) == (rows[k], "xx", f"s{k}", f"p{k}") for k, r in got.items())
    assert len({got[len(plain) + k].shard for k in range(len(linked))}) == 1
    sizes = [sum(r.shard == s for r in got.values()) for s in range(24)]
    assert max(sizes) - min(sizes) <= 1


def test_links_by_the_rarest_shared_line(spark):
    docs = documents(spark, ["common\nrare\nown", "common\nrare", "common\n \nother", "common", " \n", None, "", "alone"])
    groups = {}
    for r in shared_line_links(docs).collect():
        groups.setdefault(r.group, []).append(r.id)
    assert sorted(map(sorted, groups.values())) == [[0, 1], [0, 1, 2, 3]]


def test_shards_follow_lines_of_more_documents_than_a_shard_holds(spark):
    rows = [f"{'common' if k < 60 else f'own {k}'}\n{f'pair {k // 2}' if k < 20 else f'other {k}'}" for k in range(200)]
    docs = documents(spark, rows)
    shard = {r.doc_id: r.shard for r in shard_documents(docs, 8, links=shared_line_links(docs)).collect()}
    assert len({shard[k] for k in range(20, 60)}) <= 5
    assert sum(shard[k] == shard[k + 1] for k in range(0, 20, 2)) >= 8


def test_sharding_joins_no_tables_of_one_row_per_shard(spark, capsys):
    """Such joins add up to plans that fill the memory of the session that submits them."""
    docs = documents(spark, [f"pair {k // 2}\nown {k}" for k in range(40)])
    balanced_shards(docs.select("doc_id"), shared_line_links(docs), 4).explain()
    plan = capsys.readouterr().out
    assert "Scan ExistingRDD" in plan and plan.count("Join") <= 1

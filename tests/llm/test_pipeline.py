"""All stages over odd rows: every kind of copy goes once, clean documents stay, and only the result is left stored."""

import random
from pathlib import Path

import corpus_pipeline
from casetrail.session import shared_dir


def test_stages_keep_clean_documents_and_leave_only_their_result(spark, tmp_path):
    rng = random.Random(8)
    text = lambda n: " ".join(f"w{rng.randrange(5000)}" for _ in range(n))  # invented words
    clean = [(i, text(60)) for i in range(40)]
    item = text(20)
    docs = clean + [(100, clean[0][1]), (101, clean[1][1] + " more"), (102, item), (3, clean[3][1]), (103, None), (104, ""), (None, text(30))]
    rows = [(i, t, "s", i, None, "x") for i, t in docs]  # columns named like those that stages use
    spark.createDataFrame(rows, "doc_id long, text string, source string, _id long, text_sha256 string, _sha string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(40)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None), (None, "w1")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    folder = Path(shared_dir(spark).removeprefix("file:")) / "casetrail"
    before = set(folder.glob("*"))
    packed = corpus_pipeline.run(spark, str(tmp_path))
    kept = [p["doc_id"] for r in packed.collect() for p in r.asDict(recursive=True)["pieces"] if p["piece"] == 0]
    assert len(kept) == len(set(kept))
    assert 102 not in kept and len({0, 100} & set(kept)) == 1 and len({1, 101} & set(kept)) == 1
    assert set(range(2, 40)) | {None} <= set(kept) and len({103, 104} & set(kept)) == 1
    assert {p.name.rsplit("-", 1)[0] for p in set(folder.glob("*")) - before} == {"packing"}

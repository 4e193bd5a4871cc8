"""The stages of the corpus pipeline on small made-up documents."""

from __future__ import annotations

import random
from pathlib import Path
from urllib.parse import urlparse

import corpus_pipeline

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def test_each_decision_takes_effect(spark, tmp_path):
    pick = random.Random(8)
    prose = lambda n: " ".join("".join(pick.choice("abcdefghij") for _ in range(pick.randint(2, 9))) for _ in range(n))
    passage = prose(60)
    clean = [prose(150) for _ in range(6)]
    texts = [*clean, clean[0], "spam spam eggs\n" * 50, prose(80) + " " + passage, prose(90) + " " + passage, None, ""]
    df = spark.createDataFrame([(i, t, "en", "a", len(t or "")) for i, t in enumerate(texts)], COLUMNS)
    df.write.parquet(f"{tmp_path}/documents.parquet")
    docs, seen = df, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).checkpoint()
        assert docs.columns == df.columns
        seen.append({r.doc_id: r.text for r in docs.collect()})
    assert sorted(seen[0]) == [0, 1, 2, 3, 4, 5, 6, 8, 9]
    assert sorted(seen[1]) == sorted(seen[2]) == [0, 1, 2, 3, 4, 5, 8, 9]
    assert [seen[2][i] for i in range(6)] == clean
    assert passage in seen[2][8] and passage not in seen[2][9] and texts[9].startswith(seen[2][9][:200])
    folder = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    before = set(folder.iterdir())
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == {0, 1, 2, 3, 4, 5, 8, 9}
    # Of the first three stages only the outputs are left.
    left = [path.name.rsplit("-", 1)[0] for path in set(folder.iterdir()) - before]
    assert sorted(left) == ["near-duplicates", "pieces", "quality-rules", "repeated-passages"]

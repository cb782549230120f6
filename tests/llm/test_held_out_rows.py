"""Models never learn from the rows that are held out to measure them."""

from __future__ import annotations

import zlib

from corpus_rows import prose

from fleetrisk.llm import jobs


def held_out(doc_id: int, parts: int, rest: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % parts == rest


def test_labels_of_held_out_documents_do_not_change_any_score(spark, documents, tmp_path):
    rows = [(i, prose(i, 40) + " junk" * (30 * (i % 2))) for i in range(300)]
    results = []
    for version in (0, 1):  # the second time, held-out labels are the other way round
        folder = tmp_path / str(version)
        documents(rows).write.parquet(f"{folder}/documents.parquet")
        labels = [(i, (i + version * held_out(i, 5, 0)) % 2) for i, _ in rows]
        spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
        results.append({r["doc_id"]: r for r in jobs.score_quality(spark, str(folder)).collect()})
    assert results[0] == results[1]
    assert all(r["held_out"] == held_out(i, 5, 0) for i, r in results[0].items())
    assert all(r["predicted"] == i % 2 for i, r in results[0].items() if r["held_out"])


def test_languages_of_held_out_documents_do_not_change_any_prediction(spark, documents, tmp_path):
    other = str.maketrans("abcdefghij", "klmnopqrst")
    rows = [(i, prose(i, 40).translate(other) if i % 2 else prose(i, 40)) for i in range(120)]
    results = []
    for version in (0, 1):
        langs = {i: "ab"[i % 2] if not (version and held_out(i, 4, 2)) else "zz" for i, _ in rows}
        documents(rows, lang=langs).write.parquet(f"{tmp_path}/{version}/documents.parquet")
        results.append({r["doc_id"]: r for r in jobs.identify_languages(spark, f"{tmp_path}/{version}").collect()})
    assert results[0] == results[1]
    assert all((r["held_out"], r["lang_pred"]) == (held_out(i, 4, 2), "ab"[i % 2]) for i, r in results[0].items())

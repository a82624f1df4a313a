"""First-stage folders that are read from their paths."""

from lexigraph.plans import jobs


def test_saved_folders(spark, tmp_path):
    # Made-up folders: one with two size lines and stray lines, one without a size.
    files = {
        "runs/a/part-r-00000": "x_1\t2\r\ny z_1\t1\n\nno tab\nx_2\t1\rx_2\t1\n",
        "runs/a/part-r-00003": "other\ncount\t9\ncount\t4\nq_1\t5\n",
        "b/part-r-00001": "x_1\t3\n",
    }
    for name, text in files.items():
        path = tmp_path / "saved" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
    for _ in range(2):  # a second run replaces the first one's output
        got = jobs.tfidf_saved_folder_job(spark, f"file://{tmp_path}/saved", str(tmp_path / "out"))
        rows = sorted(tuple(r) for r in got.select("dir", "doc_id", "line").collect())
        assert rows == [("runs/a", "1", "1\tx_2.77259\ty z_2.19722\t"), ("runs/a", "2", "2\tx_2.77259\t")]

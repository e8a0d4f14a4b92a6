"""Columns of the input may have the names that operators use for their own."""

from metricwatch.llm import repeats, secret_scan


def test_own_column_names_do_not_clash(spark):
    passage = " ".join(f"w{n}" for n in range(20))
    # A credential made up for the test.
    rows = [(1, passage + " password: hunter2hunter2", 7, 8, 9), (2, passage, 7, 8, 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, found_id int, found_rules int, span_doc_id int")
    found = {r.doc_id: r for r in secret_scan.find_secrets(docs).collect()}
    assert len(found[1].secrets) >= 1 and not found[2].secrets and found[1].found_id == 7 and found[1].found_rules == 8
    cut = {r.doc_id: r for r in repeats.cut_repeats(docs).collect()}
    assert cut[2].text == "" and cut[1].text == rows[0][1] and cut[2].span_doc_id == 9

"""Every count row has one fate."""

from __future__ import annotations

from cuadre.plans.ledger import count_row_ledger


def test_each_fate(spark):
    booklet, asc = "Cuadernillo de conocimientos pedagógicos", "ASC - INSTRUMENTOS.xlsx"
    made = [
        ("notas.xlsx", 9, 2, "LIMA", booklet, "1", 0), (asc, 1, 2, "LIMA", booklet, "2", 0),
        (asc, 2, 2, "LIMA", booklet, "3", 0), (asc, 2, 2, "LIMA", booklet, "4", 1), (asc, 2, 3, "lima", booklet, "5", 0),
        (asc, 2, 4, "LIMA", None, "6", 0), (asc, 2, 5, "LIMA", booklet, "s/d", 0),
        ("ACC - INSTRUMENTOS.xlsx", 3, 2, "lima", booklet, "7", 0),
    ]
    rows = spark.createDataFrame(made, "file_name string, upload_id long, row_no long, site string, item_type string, qty string, received_at int")
    rows = rows.selectExpr("'b' batch_id", "'IE 1' venue", "*")
    plan = spark.createDataFrame([("b", s, "LIMA", "IE 1") for s in ("OP1", "OP2")], "batch_id string, sheet string, site string, venue string")
    assert {(r.slot, r.fate): (r.n_rows, r.qty_total) for r in count_row_ledger(rows, plan).collect()} == {
        (None, "unrouted"): (1, 1), ("asc_inst", "superseded"): (1, 2), ("asc_inst", "counted"): (1, 3), ("asc_inst", "repeat"): (1, 4),
        ("asc_inst", "no_plan_row"): (1, 5), ("asc_inst", "no_category"): (1, 6), ("asc_inst", "not_a_number"): (1, 0), ("acc_inst", "counted"): (1, 7),
    }

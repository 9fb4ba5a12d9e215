"""Work on every delivered row is done once: cleaning its keys, and looking for its copies."""

from __future__ import annotations

from cuadre.operators.current import one_copy
from cuadre.operators.headers import inventory_sheet_parse
from cuadre.operators.rules import OP1, OP2
from cuadre.plans.inventory import venue_counts


def test_keys_are_cleaned_once_and_blank_ones_dropped(spark):
    rows = [("b", "acc_inst", 2.0, site, venue, "Ficha de respuesta") for site, venue in (("Ñuñoa", "IE 1"), (" ", "IE 1"), ("Ñuñoa", None), (None, " "), ("NUNOA", "ie 1 "))]
    rows += [("b", "asc_inst", 3.0, site, "IE 1", "Ficha de respuesta") for site in ("Ñuñoa", None, "\u00a0")]
    facts = spark.createDataFrame(rows, "batch_id string, slot string, qty double, site string, venue string, item_type string")
    for spec, cleaning, expected in ((OP2, "translate(", [("nunoa", "ie 1", 4.0)]), (OP1, "trim(", [("Ñuñoa", "IE 1", 3.0)])):
        counts = venue_counts(facts, spec)
        assert [tuple(r) for r in counts.select("k_site", "k_venue", "answer_sheets").collect()] == expected
        plan = counts._jdf.queryExecution().optimizedPlan().toString()
        assert cleaning in plan
        assert not [line for line in plan.splitlines() if "Filter" in line and cleaning in line]


def test_rows_are_sorted_once_to_find_copies(spark):
    rows = spark.range(10).selectExpr("id % 5 as upload_id", "id % 5 + 1 as row_no", "id as received_at")
    copies = one_copy(rows)
    assert sorted(r.received_at for r in copies.collect()) == [0, 1, 2, 3, 4]
    plan = copies._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1]
    assert "Window" in plan and plan.count("Sort [") == 1


def test_grids_are_not_shuffled_to_find_their_headers(spark):
    uploads = spark.createDataFrame([(1, "b", "ACC INSTRUMENTOS.xlsx", "/p", 1)], "file_id long, batch_id string, file_name string, path string, upload_seq long")
    grid = [(1, "Hoja1", 0, 1, ["Inventario", None]), (1, "Hoja1", 0, 2, ["Sede Operativa ", "Local", "Tipo", "Inventario en campo"]), (1, "Hoja1", 0, 3, ["Ica", "IE 1", "Sobre", "4"])]
    sheet_rows = spark.createDataFrame(grid, "file_id long, sheet string, sheet_no int, row_no long, cells array<string>")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # tables of any size, as far as Spark can tell
    try:
        parsed = inventory_sheet_parse(uploads, sheet_rows)
        joins = [line for line in parsed._jdf.queryExecution().sparkPlan().toString().splitlines() if "Join" in line]
        assert "BroadcastHashJoin" in joins[0] and "sheet_no" in joins[0]
        assert [(r.site, r.qty) for r in parsed.collect()] == [("Ica", 4.0)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)

"""Scores of counted quantities: the odd venue stands out, tracks stay apart."""

from __future__ import annotations

from cuadre.operators.current import routed_uploads
from cuadre.plans.forecast import quantity_anomaly_scores


def test_unusual_venue_scores_highest(spark):
    made = [("b", f"{track} - INSTRUMENTOS.xlsx", u, n, "LIMA", f"IE {n}", "Cuadernillo de conocimientos pedagógicos", "90" if (track, n) == ("ASC", 7) else "10")
            for u, track in ((1, "ASC"), (2, "NOM")) for n in range(2, 9)]
    rows = spark.createDataFrame(made, "batch_id string, file_name string, upload_id long, row_no long, site string, venue string, item_type string, qty string")
    rows = rows.selectExpr("*", "cast(null as timestamp_ntz) reported_at", "timestamp_ntz'2026-03-01' received_at")
    plan = spark.createDataFrame([], "batch_id string, sheet string, site string, venue string, exp_booklets string")
    scored = quantity_anomaly_scores(rows, plan)
    scores = {(r.slot, r.venue): r.score for r in scored.collect()}
    assert len(scores) == 14
    assert max(scores, key=scores.get) == ("asc_inst", "IE 7") and scores["asc_inst", "IE 7"] > 2
    assert all(v == 0 for (slot, _), v in scores.items() if slot == "nom_inst")
    # The count rows are summed once, not again for every median and mean.
    assert "categories" not in scored._jdf.queryExecution().optimizedPlan().toString()


def test_file_names_are_routed_once_per_file(spark):
    rows = spark.range(3).selectExpr("'b' batch_id", "'ASC - INSTRUMENTOS.xlsx' file_name", "id upload_id")
    routed = routed_uploads(rows).where("slot = 'asc_inst'")
    above, below = routed._jdf.queryExecution().optimizedPlan().toString().split("Aggregate", 1)
    assert "INSTRUMENTO" in above and "contains" not in below.lower()
    assert routed.count() == 3

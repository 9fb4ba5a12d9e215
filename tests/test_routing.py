"""File routing, latest file per slot and readiness."""

from __future__ import annotations

from cuadre.operators.routing import latest_file_per_slot, readiness, route, route_files

# Hand-worked routing cases: file name and the slot it routes to.
ROUTES = [
    ("asc - postulantes.xlsx", "asc"),
    ("NOM - INSTRUMENTOS.xlsx", "nom_inst"),
    ("A C C - F A.xlsx", "acc_fa"),
    ("NOM - FA.xlsx", None),
    ("NOM ACC FA.xlsx", "acc_fa"),
    ("ACC FA INSTRUMENTOS.xlsx", "acc_inst"),
    ("NOM POSTULANTES ACTAS CUSCO.xlsx", "asc"),
    ("POSTULANTES.xlsx", None),
    ("~$ASC - FA.xlsx", "asc_fa"),
    ("PLANTILLA REPORTE.xlsx", None),
]


def _uploads(spark, names):
    rows = [(i, "b1", n, f"/in/b1/{i:02d}_{n}", i, 100) for i, n in enumerate(names, 1)]
    return spark.createDataFrame(rows, "file_id long, batch_id string, file_name string, path string, upload_seq long, n_bytes long")


def test_route_names(spark):
    got = {r.file_name: r.slot for r in route_files(_uploads(spark, [n for n, _ in ROUTES])).collect()}
    assert got == dict(ROUTES)


def test_latest_file_replaces_earlier(spark):
    up = _uploads(spark, ["ASC - FA.xlsx", "asc fa.xlsx", "ACC - FA.xlsx", "notas.xlsx"])
    rows = {r.slot: (r.file_id, r.n_candidates) for r in latest_file_per_slot(up).collect()}
    assert rows == {"asc_fa": (2, 2), "acc_fa": (3, 1)}


def test_readiness_of_forms_only_batch(spark):
    up = _uploads(spark, ["ACC - INSTRUMENTOS.xlsx", "ACC - FA.xlsx"])
    present = route(up).select("batch_id", "slot")
    got = {r.report: (r.ready, list(r.missing)) for r in readiness(present, up).collect()}
    assert got["OP2"] == (True, [])
    assert got["OP1"] == (False, ["asc_fa", "asc_inst", "nom_inst"])
    assert got["ASISTENCIA"][0] is False and got["COMBINED"][0] is False

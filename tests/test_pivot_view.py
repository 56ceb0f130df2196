"""The snapshot pivot view's parameters against a plain-Python filter."""

import datetime as dt
import re

from shortfall.operators import snapshot_pivot as sp
from shortfall.plans import snapshot_jobs


def test_pivot_view_parameters_match_brute_force(spark, data_dir):
    cells_df = snapshot_jobs.load_snapshot_cells(spark, f"{data_dir}/odd")
    cells = [r.asDict() for r in cells_df.collect()]
    keys = ("Codigo", "Nombre", "ID_Pallet", "Almacen")
    last = max(c["Fecha_Reporte"] for c in cells)
    warehouse = sorted({c["Almacen"] for c in cells})[0]
    lo, hi = dt.date(2026, 10, 10), dt.date(2026, 10, 12)
    view = sp.PivotView(search="^10000", warehouse=warehouse, exclude="1000001, ", include="",
                        only_active=True, date_from=lo, date_to=hi)
    got = sorted((tuple(r[k] for k in keys), r["Fecha_Reporte"], r["Cantidad"])
                 for r in sp.pivot_view(cells_df, view).collect())
    active = {tuple(c[k] for k in keys) for c in cells if c["Fecha_Reporte"] == last and c["Cantidad"] != 0}
    kept = {tuple(c[k] for k in keys) for c in cells
            if re.search("(?i)^10000", c["Codigo"]) and c["Almacen"] == warehouse and c["Codigo"] != "1000001"}
    kept &= active
    want = []
    for key in kept:
        inside = [(key, c["Fecha_Reporte"], c["Cantidad"]) for c in cells
                  if tuple(c[k] for k in keys) == key and lo <= c["Fecha_Reporte"] <= hi]
        want += inside or [(key, None, None)]
    assert got == sorted(want, key=lambda t: (t[0], t[1] or dt.date.min))
    assert any(d is None for _, d, _ in got) or not kept

"""Before-and-after comparisons: maps around weekly shifts, findings with and without uploads."""

from __future__ import annotations

import datetime as dt
import tempfile

from defectlens import catalog
from defectlens.reference_sql import oracle_statements
from tests.oracle import compare, duck
from tests.synthetic import write_tables

MAPS = """
WITH g AS (
  SELECT DISTINCT e.ANALYSIS_NO, e.RANK, w.side, h.glass_id, h.code
  FROM e, (SELECT 0 AS side UNION ALL SELECT 1) w, glass_history h
  WHERE h.model = e.MODEL AND h.code = e.CODE AND h.process = e.EXPLAIN_PROCESS AND h.line = e.EXPLAIN_LINE
    AND coalesce(h.week_label, strftime(h.ts, '%G-%V')) = string_split(e.WINDOW_CHANGE, ' -> ')[w.side + 1]
),
n AS (SELECT ANALYSIS_NO, RANK, count(*) FILTER (side = 0) AS n0, count(*) FILTER (side = 1) AS n1 FROM g GROUP BY ALL),
p AS (
  SELECT g.ANALYSIS_NO, g.RANK, g.side, CAST(least(greatest(floor((def_pnt_y + 750) / 250), 0), 5) * 6
         + least(greatest(floor((def_pnt_x + 900) / 300), 0), 5) + 1 AS INTEGER) AS zone
  FROM g JOIN defect_points d USING (glass_id, code) WHERE def_pnt_x IS NOT NULL AND def_pnt_y IS NOT NULL
),
z AS (
  SELECT n.*, p.zone, count(*) FILTER (side = 0) AS p0, count(*) FILTER (side = 1) AS p1
  FROM n JOIN p USING (ANALYSIS_NO, RANK) GROUP BY ALL
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY ANALYSIS_NO, RANK ORDER BY
    round(abs(coalesce(p1 / nullif(n1, 0), 0) - coalesce(p0 / nullif(n0, 0), 0)), 9) DESC, zone) AS place,
    sum(p0) OVER (PARTITION BY ANALYSIS_NO, RANK) AS s0, sum(p1) OVER (PARTITION BY ANALYSIS_NO, RANK) AS s1
  FROM z
)
SELECT e.ANALYSIS_NO, e.RANK, coalesce(n0, 0) AS N_PREV, coalesce(n1, 0) AS N_CURR, coalesce(s0, 0) AS POINTS_PREV,
       coalesce(s1, 0) AS POINTS_CURR, zone AS ZONE
FROM e LEFT JOIN n USING (ANALYSIS_NO, RANK) LEFT JOIN (SELECT * EXCLUDE (n0, n1) FROM r WHERE place = 1) r USING (ANALYSIS_NO, RANK)
"""


def test_maps_around_shifts_equal_plain_sql(spark):
    made_up = write_tables(tempfile.mkdtemp(prefix="made-up-tables-", dir="/tmp"))
    got = catalog.shift_map_comparison(spark, made_up).toPandas()
    con = duck(made_up)
    con.register("e", catalog.weekly_change_explanation(spark, made_up).toPandas())
    want = con.execute(MAPS).df()
    assert len(got) and got["ZONE"].notna().any()
    assert not compare(got[list(want.columns)], want)
    assert ((got["PATTERN_PREV"] == "Normal") == (got["POINTS_PREV"] == 0)).all()


def test_upload_impact_equals_two_screenings(spark, sf001):
    got = catalog.upload_impact_screening(spark, sf001).toPandas()
    sql = oracle_statements()
    con = duck(sf001)
    before = con.execute(sql["screening_findings"]).df()
    con.execute(f"CREATE TABLE merged AS {sql['history_merge']}")
    con.execute(f"CREATE TABLE typed AS {sql['history_load']}")
    same = "k.GLASS_ID = h.glass_id AND k.PROCESS = h.process AND k.MACHINE_ID = h.machine_id AND k.CODE = h.code AND k.TIMESTAMP = h.ts"
    con.execute(f"""CREATE TABLE combined AS
        SELECT glass_id, model, ts, process, line, machine, machine_no, machine_id, code, defect_qty, week_label, loaded_at
        FROM glass_history h WHERE NOT EXISTS (SELECT 1 FROM typed k WHERE {same})
        UNION ALL
        SELECT GLASS_ID, MODEL, "TIMESTAMP", PROCESS, LINE, MACHINE, MACHINE_NO, MACHINE_ID, CODE, DEFECT_QTY, WEEK_LABEL, LOADED_AT
        FROM merged h WHERE EXISTS (SELECT 1 FROM typed k WHERE {same.replace('h.ts', 'h."TIMESTAMP"')})""")
    con.execute("CREATE OR REPLACE VIEW glass_history AS SELECT * FROM combined")
    after = con.execute(sql["screening_findings"]).df()
    key = ["LOGIC", "WINDOW", "MODEL", "PROCESS", "LINE", "MACHINE_ID", "CODE"]
    values = ["LEVEL", "INDEX", "DATACOUNT"]
    for side, want in (("BEFORE", before), ("AFTER", after)):
        mine = got[got[f"LEVEL_{side}"].notna()].rename(columns={f"{v}_{side}": v for v in values})
        assert len(want) and not compare(mine[key + values], want[key + values])
    absent = got["LEVEL_BEFORE"].isna(), got["LEVEL_AFTER"].isna()
    assert ((got["STATUS"] == "NEW") == absent[0]).all() and ((got["STATUS"] == "GONE") == absent[1]).all()
    assert ((got["STATUS"] == "SAME") == (got["LEVEL_BEFORE"] == got["LEVEL_AFTER"])).all()

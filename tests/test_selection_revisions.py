"""Selections of an evening equal those of loads that had only the files landed by then."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F
from candlewick.params import DEFAULT_PARAMS
from candlewick.plans.load import load_and_screen, selection_revisions
from candlewick.sources.tables import SCHEMAS, Tables, table_path
from helpers import data_dir

# thresholds that many codes pass, so that the cap and every correction matter
LOOSE = DEFAULT_PARAMS.with_(price_ratio=Decimal("0.9"), amount_ratio=Decimal("0.8"), ceiling=Decimal(3), cap=12)


def test_revisions_equal_loads_of_what_had_landed(spark):
    root, first, last = data_dir("sf0.01"), dt.date(2024, 12, 23), dt.date(2025, 1, 10)
    found = selection_revisions(spark, root, first, last, LOOSE).collect()
    final = {(r["as_of"], r["code"]): r["later_high"] for r in load_and_screen(spark, root, first, last, p=LOOSE).collect()}
    assert {(r["as_of"], r["code"]): r["final_later_high"] for r in found if r["change"] != "withdrawn"} == final
    changed = 0
    for day in (dt.date(2024, 12, 30), dt.date(2025, 1, 2), dt.date(2025, 1, 8)):
        then = tempfile.mkdtemp()
        for name in SCHEMAS.keys() - {"raw_quotes"}:
            os.symlink(table_path(root, name), table_path(then, name))
        landed = Tables(spark, root).raw_quotes.where(F.to_date("landed_at") <= F.lit(day))
        landed.write.parquet(table_path(then, "raw_quotes"))
        known = {r["code"]: r["later_high"] for r in load_and_screen(spark, then, first, day, p=LOOSE).collect()
                 if r["as_of"] == day}
        own = [r for r in found if r["as_of"] == day]
        assert {r["code"]: r["known_later_high"] for r in own if r["change"] != "added"} == known and known
        assert all((r["change"] == "kept") == (r["code"] in known and (day, r["code"]) in final) for r in own)
        changed += sum(r["known_later_high"] != r["final_later_high"] for r in own)
    assert changed

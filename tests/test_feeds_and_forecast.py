"""CSV feeds keep every value, and forecasts know only the days before. All rows are made up for the tests."""

import datetime as dt
import math

from berthwise.operators.forecast import next_day_forecast
from berthwise.plans import queries
from berthwise.schemas import RAW_POSITIONS_CSV
from berthwise.sources.files import read_position_feeds, write_csv
from tests.conftest import data_dir

ODD_TEXTS = [None, "", " 1 ", '"', 'a"b', '""', "a,b", "two\nlines", "a\r\nb", "back\\slash", "#1", "NULL", "null", "NaN", "é🚢", "'", "\t"]


def test_feeds_keep_values_and_exchange_only_named_stations(spark, tmp_path):
    numbers = [None, math.nan, 0.1 + 0.2, -1e-300, 181.0, 5e300]
    rows = [(t, ODD_TEXTS[-i], numbers[i % 6], numbers[(i + 1) % 6], numbers[(i + 2) % 6]) for i, t in enumerate(ODD_TEXTS)]
    df = spark.createDataFrame(rows, RAW_POSITIONS_CSV)
    write_csv(df, str(tmp_path / "north 1+%"))
    write_csv(df.repartition(3), str(tmp_path / "south" / "20240101"))
    write_csv(df.limit(0), str(tmp_path / "silent"))
    out = read_position_feeds(spark, str(tmp_path), longitude_first=["south"]).collect()
    got = {name: sorted(str(tuple(r)[:5]) for r in out if r.source_file.startswith(name + "/")) for name in ("north 1+%", "south")}
    assert len(out) == 2 * len(rows)
    assert got["north 1+%"] == sorted(str(r) for r in rows)
    assert got["south"] == sorted(str((a, b, lon, lat, sog)) for a, b, lat, lon, sog in rows)


def test_forecast_error_and_ignorance_of_later_days(spark):
    first, last = dt.date(2025, 3, 24), dt.date(2025, 3, 30)
    folder = data_dir("sf0.01")
    out = {(r.port_id, r.day): r for r in queries.next_day_vessel_forecast(spark, folder).collect()}
    assert len(out) % 7 == 0 and all(r.forecast >= 0 for r in out.values())
    zoned = queries.zone_pings(spark, folder)
    counts = {
        (r.port_id, r.d): r.n
        for r in zoned.selectExpr("port_id", "date(timestamp) as d", "vessel_id").distinct().groupBy("port_id", "d").count().toDF("port_id", "d", "n").collect()
    }
    day = dt.timedelta(days=1)
    assert all(r.actual == counts.get(k, 0) for k, r in out.items())
    error = sum((r.forecast - r.actual) ** 2 for r in out.values())
    repeated = sum((counts.get((p, d - day), 0) - r.actual) ** 2 for (p, d), r in out.items())
    assert error <= 1.25**2 * repeated
    until = dt.date(2025, 3, 26)
    known = next_day_forecast(zoned.where(f"timestamp < '{until}'"), first, last).collect()
    assert len(known) == len(out)
    assert all(r.forecast == out[r.port_id, r.day].forecast for r in known if r.day <= until)

"""Export lateness flags against a brute-force check on made-up deliveries."""

import datetime as dt
import random

from shelfline.operators.runs import export_lateness


def test_out_of_order_and_redelivery_match_brute_force(spark):
    rnd = random.Random(5)
    base = dt.datetime(2026, 1, 1)
    rows = []
    for i in range(60):
        crawl = base + dt.timedelta(hours=rnd.randrange(0, 24 * 20, 6))
        delivered = crawl + dt.timedelta(hours=rnd.choice([1, 2, 30, 200]))
        rows.append((i, f"file_{crawl:%Y%m%d%H}.csv", crawl, delivered))
    rows.append((100, rows[0][1], rows[0][2], rows[0][3]))  # a re-delivery at the same time, larger id
    df = spark.createDataFrame(rows, "export_id long, file_name string, exported_at timestamp_ntz, delivered_at timestamp_ntz")
    got = {r.export_id: r for r in export_lateness(df).collect()}
    for eid, name, crawl, delivered in rows:
        late = any(d < delivered and c > crawl for _, _, c, d in rows)
        copy = any((n, c) == (name, crawl) and (d < delivered or (d == delivered and e < eid))
                   for e, n, c, d in rows if e != eid)
        assert got[eid].out_of_order is late, eid
        assert got[eid].is_redelivery is copy, eid
        assert got[eid].lag_seconds == int((delivered - crawl).total_seconds())

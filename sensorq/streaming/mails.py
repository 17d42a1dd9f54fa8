"""Alert mails decided while the feed streams in, at most one per site and kind in 24 hours.

The first landing with an offending row sends a mail. Offending rows that land
within 24 hours of it wait, and the first landing after that time sends them
all with the next mail.

The ledger table holds what has to outlive a micro-batch: each micro-batch
reads the part that the one before it wrote and writes its own, under its
number: the mails it sent, and for every site and kind the last mail and the
rows that wait. A micro-batch that runs again, after a failure or a restart,
replaces its own part and so sends nothing twice. Files that landed at the
same moment may come in different micro-batches; then the later one updates
the mail of that moment, whose key stays the same.

The feed must come in the order of landing. Rows are counted per landing before
they are brought together, so a site with most of the rows is no bottleneck.
"""

from datetime import timedelta

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorq.operators.alerts import ALERT_TEXT, kinds_of
from sensorq.operators.normalize import CARRY, normalize
from sensorq.streaming.tables import read_last_part, read_upserts, upsert_sink, write_updates

PAUSE = timedelta(hours=24)
MAIL_KEYS = ("site_id", "kind", "sent_at")
#: sent_at is null for rows that wait for the next mail.
LEDGER = "site_id long, kind string, sent_at timestamp, n_rows long, stations array<long>"


def offending_landings(staged: DataFrame) -> DataFrame:
    """Incomplete and out-of-range rows per site, kind and moment of landing."""
    rows = staged.select("site_id", "station_id", "landed_at", F.explode(kinds_of()).alias("kind"))
    return rows.groupBy("site_id", "kind", "landed_at").agg(
        F.count(F.lit(1)).alias("n_rows"), F.collect_set("station_id").alias("stations")
    )


def _next_part(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """The ledger of one site and kind from its last part and the new landings."""
    earlier = rows[rows["landed_at"].isna()]
    mails = [[r.sent_at, r.n_rows, set(r.stations)] for r in earlier[earlier["sent_at"].notna()].sort_values("sent_at").itertuples()][-1:]
    waiting, stations = 0, set()
    for r in earlier[earlier["sent_at"].isna()].itertuples():
        waiting, stations = r.n_rows, set(r.stations)
    for r in rows[rows["landed_at"].notna()].sort_values("landed_at").itertuples():
        if mails and r.landed_at <= mails[-1][0]:
            mails[-1][1] += r.n_rows
            mails[-1][2].update(r.stations)
            continue
        waiting, stations = waiting + r.n_rows, stations.union(r.stations)
        if not mails or r.landed_at >= mails[-1][0] + PAUSE:
            mails.append([r.landed_at, waiting, stations])
            waiting, stations = 0, set()
    if waiting:
        mails.append([pd.NaT, waiting, stations])
    return pd.DataFrame([(*key, at, n, sorted(s)) for at, n, s in mails], columns=["site_id", "kind", "sent_at", "n_rows", "stations"])


def write_mails(staged: DataFrame, batch_id: int, ledger: str) -> None:
    """Write the ledger part of one micro-batch of staged rows (with site_id)."""
    last = read_last_part(staged.sparkSession, ledger, batch_id, LEDGER)
    rows = offending_landings(staged).unionByName(last, allowMissingColumns=True)
    write_updates(rows.groupBy("site_id", "kind").applyInPandas(_next_part, LEDGER), batch_id, ledger)


def stream_alert_mails(feed: DataFrame, ledger: str, checkpoint: str, trigger=None):
    """Keep the ledger current from a raw feed stream that carries site_id."""
    staged = normalize(feed, carry=("site_id", *CARRY))
    return upsert_sink(staged, ledger, checkpoint, trigger, write=write_mails)


def read_mails(spark: SparkSession, ledger: str) -> DataFrame:
    """All mails sent so far: site, kind, moment, rows and stations that called for it, subject and body."""
    mails = read_upserts(spark, ledger, MAIL_KEYS).where("sent_at IS NOT NULL")
    missing = F.col("kind") == "missing"
    texts = [F.when(missing, ALERT_TEXT["missing"][i]).otherwise(ALERT_TEXT["extreme"][i]) for i in (0, 1)]
    n_stations = F.size("stations").cast("long").alias("stations")
    return mails.select(*MAIL_KEYS, "n_rows", n_stations, texts[0].alias("subject"), texts[1].alias("body"))

"""Writing small landing folders for stream tests: one CSV file per delivery."""

import csv
import datetime as dt
import math
import os

from sensorq.schema import DELIVERED, RAW


def _text(v):
    if v is None:
        return ""
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return str(v)


def land(folder, file_name, rows, landed_at, delivered=False):
    """Write rows (dicts) as a headerless CSV file landed at `landed_at`."""
    cols = (DELIVERED if delivered else RAW).fieldNames()
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, file_name)
    with open(path, "w", newline="") as fh:
        w = csv.writer(fh, quoting=csv.QUOTE_MINIMAL, lineterminator="\n")
        for r in rows:
            w.writerow([_text(r.get(c)) for c in cols])
    stamp = landed_at.replace(tzinfo=dt.timezone.utc).timestamp()
    os.utime(path, (stamp, stamp))
    return path

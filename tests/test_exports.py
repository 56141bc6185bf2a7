"""The per-artist export writes one headed CSV file per artist, lines in date order, nets in
plain notation."""

import csv
import glob
import os

from tallyroll.plans import queries as q
from tallyroll.plans.workspace import checkpoint_root
from tests.conftest import data_dir


def test_one_csv_per_artist_in_date_order(spark):
    lines = q.export_artist_lines(spark, data_dir("sf0.001"))
    # The returned rows are those stored for the files, not computed a second time.
    assert all("/exported_lines/" in path for path in lines.inputFiles())
    root = checkpoint_root(spark)
    folders = sorted(glob.glob(f"{root}/tallyroll/*/run-*/artist_exports/v*"), key=os.path.getmtime)
    latest = folders[-1]
    artists = {r[0] for r in lines.select("artist_name").distinct().collect()}
    dirs = [d for d in glob.glob(f"{latest}/artist_name=*") if os.path.isdir(d)]
    assert len(dirs) == len(artists)
    total = 0
    for d in dirs:
        files = glob.glob(f"{d}/*.csv")
        assert len(files) == 1
        with open(files[0], newline="") as fh:
            rows = list(csv.DictReader(fh))
        total += len(rows)
        dates = [r["date"] for r in rows if r["date"]]
        assert dates == sorted(dates)
        assert all("E" not in r["net"] for r in rows)
    assert total == lines.count()

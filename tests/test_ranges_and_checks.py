import os
import tempfile
from tripflow.schemas import RAW_TRIP
from tripflow.sources.history import read_csv_history, year_globs


def _trips(spark, pickups):
    rows = [(1, p, p, 1, 1.0, 1, "N", 1, 1, 1, 1.0, 0.0, 0.5, 0.0, 0.0, 0.3, 1.0, None) for p in pickups]
    return spark.createDataFrame(rows, RAW_TRIP)


def test_csv_history_binds_by_position(spark):
    import gzip
    folder = tempfile.mkdtemp(dir=spark.conf.get("spark.checkpoint.dir"))
    header = ",".join(f.name for f in RAW_TRIP.fields)
    # Made-up history lines; the 2015 file must not be read.
    for name, line in [("yellow_2016-01_c000.csv.gz", "1,2016-01-01 00:00:00,2016-01-01 00:05:00,1,1.5,1,N,57,112,1,"
                        "7.5,0.5,0.5,1,0,0.3,9.8,"),
                       ("yellow_2015-12_c000.csv.gz", "2,2016-02-01 00:00:00,x,1,1,1,N,1,1,1,1,1,1,1,1,1,1,")]:
        with gzip.open(os.path.join(folder, name), "wt") as fh:
            fh.write(header + "\n" + line + "\n")
    df = read_csv_history(spark, year_globs(folder, [2016, 2017]))
    rows = df.collect()
    assert len(rows) == 1 and rows[0].PULocationID == 57 and rows[0].congestion_surcharge is None

"""Data-lake discovery and governance as Spark jobs.

The package turns raw storage listings, byte samples, a catalog export and
review decisions into catalog snapshots, schema profiles, personal-data tags,
review state and notification digests.  Every operator is a DataFrame-in,
DataFrame-out function; ``*_job`` functions read the tables from a folder and
run one operator end to end.
"""

__all__ = ["FILE_KEY", "SAMPLE_KEY"]

# A listed file is identified by these four columns, compared exactly.
FILE_KEY = ["storage_type", "account", "container", "full_path"]
# A sample (or an inventory row) is one file in one scan.
SAMPLE_KEY = ["scan_id"] + FILE_KEY


def _ship_by_value() -> None:
    """Send this package's functions to Python workers by value.

    Pandas UDFs reference helpers in this package; pickling them by value
    lets executors run them without the package being installed there.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()

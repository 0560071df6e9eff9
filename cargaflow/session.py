"""Spark session settings the jobs rely on, and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

#: Settings every job assumes: UTC clock, adaptive execution with skew splitting,
#: Arrow batches for the few Python stages.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
    # Whole files and pages travel as cells: bound each Arrow batch by bytes as well as rows.
    "spark.sql.execution.arrow.maxBytesPerBatch": "64m",
}


def build_session(master: str | None = None, app_name: str = "cargaflow",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session configured for these jobs.

    ``master`` and ``shuffle_partitions`` default to what the cluster sets;
    adaptive execution then merges small shuffle partitions up to 128 MB.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(SESSION_DEFAULTS)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    # Ranked rows are checkpointed reliably; let the context remove those files once unreferenced,
    # so a long-running stream does not pile them up.
    conf["spark.cleaner.referenceTracking.cleanCheckpoints"] = "true"
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_defaults(spark)
    return spark


def require_utc(spark: SparkSession) -> None:
    """Run the session's clock in UTC, which every date the jobs derive assumes.

    Arrival days, order dates, audit dates and event-time texts are all
    computed in the session zone; in a zone with daylight saving they would
    shift. Called by the table readers and the streams, so sessions built
    elsewhere get it too.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def apply_defaults(spark: SparkSession) -> None:
    """Force the runtime settings the jobs depend on (the clock zone above all)."""
    for key, value in SESSION_DEFAULTS.items():
        spark.conf.set(key, value)


def bound_batches(spark: SparkSession) -> None:
    """Keep the batches that go to Python workers at the default size here or smaller.

    Spark's own default of 10,000 rows holds a copy of as many whole texts in the executor and
    one in each worker. Sessions built elsewhere get the limit when a Python step begins.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    most = int(SESSION_DEFAULTS[name])
    if not 0 < int(spark.conf.get(name)) <= most:
        spark.conf.set(name, most)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, also used by ``DataFrame.checkpoint``.

    When the setting is missing, the context's checkpoint folder is used, and
    failing that a folder under the session's warehouse directory (a location
    every executor can reach).
    """
    sc = spark.sparkContext
    jdir = sc._jsc.sc().getCheckpointDir()
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root and jdir.isDefined():
        root = jdir.get()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_cargaflow_checkpoints"
    if not jdir.isDefined():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder under the checkpoint root for one run of ``job``."""
    return f"{checkpoint_root(spark)}/cargaflow/{job}/run-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[tuple[str, str]] = set()


def ship_package(spark: SparkSession, package_dir: str | None = None) -> None:
    """Make a Python package importable in executors' Python workers, once per application.

    The steps that run Python in tasks (decoding, page parsing, fetching,
    workbook export) call this for this package, which does what
    ``spark-submit --py-files`` would: zip the package and add it to the
    context. The zip is written under the shared checkpoint folder (named by
    its content, so unchanged code is written once). ``package_dir`` names
    another package folder to ship.
    """
    import hashlib
    import io
    import os
    import zipfile

    bound_batches(spark)
    pkg = os.path.abspath(package_dir or os.path.dirname(os.path.abspath(__file__)))
    sc = spark.sparkContext
    if (sc.applicationId, pkg) in _SHIPPED:
        return
    name = os.path.basename(pkg)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, dirs, names in os.walk(pkg):
            dirs.sort()
            for file_name in sorted(names):
                if file_name.endswith(".py"):
                    full = os.path.join(folder, file_name)
                    info = zipfile.ZipInfo(os.path.relpath(full, os.path.dirname(pkg)), (1980, 1, 1, 0, 0, 0))
                    with open(full, "rb") as f:
                        zf.writestr(info, f.read())
    data = buf.getvalue()
    target = f"{checkpoint_root(spark)}/cargaflow/code/{name}-{hashlib.sha256(data).hexdigest()[:16]}.zip"
    jvm = sc._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    fs = path.getFileSystem(sc._jsc.hadoopConfiguration())
    if not fs.exists(path):
        out = fs.create(path, True)
        try:
            out.write(bytearray(data))
        finally:
            out.close()
    sc.addPyFile(fs.makeQualified(path).toString())
    _SHIPPED.add((sc.applicationId, pkg))

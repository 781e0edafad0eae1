"""Where jobs keep the tables and staging data they write.

Work data lives under the shared folder that the cluster names in
``spark.checkpoint.dir``, so that every executor sees it and it survives the
loss of any one machine.  Where that setting is absent, a new folder under the
session's warehouse, which executors share as well, becomes the checkpoint folder.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, set to a new folder only if unset."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        root = f"{warehouse}/_tidemark/{uuid.uuid4().hex[:12]}"
        spark.sparkContext.setCheckpointDir(root)
    elif spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared root for one run of one job."""
    safe = re.sub(r"[^A-Za-z0-9_]+", "_", label)
    return f"{shared_root(spark)}/tidemark/{safe}-{uuid.uuid4().hex[:12]}"


def new_namespace(label: str) -> str:
    """A fresh catalog database name, so that separate runs never share tables."""
    safe = re.sub(r"[^A-Za-z0-9_]+", "_", label).lower()
    return f"{safe}_{uuid.uuid4().hex[:10]}"


def quote_ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when a file or folder exists at ``path`` on its file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))

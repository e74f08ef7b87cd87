"""Replay of table administration commands (create, add_family, drop).

Commands of different tables are independent, so the log is grouped by table and each
table's commands are replayed in ``admin_id`` order by a small state machine - one group
per table, never the whole log in one place.

Rules: ``create`` makes the table with its families keeping 1 version each, unless it
exists ("exists", no change) or names a family twice ("error").  ``add_family`` adds the
family keeping ``max_versions``; it fails on a missing table or an existing family.
``drop`` removes an existing table ("dropped"); a missing one is "missing", not an error.
An error changes nothing and later commands still run.  Names are case-sensitive.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from eventlens.session import ship_with_tasks

ship_with_tasks(__name__)

DEFAULT_MAX_VERSIONS = 1

_REPLAY = StructType([
    StructField("kind", StringType()),
    StructField("admin_id", LongType()),
    StructField("action", StringType()),
    StructField("table_name", StringType()),
    StructField("status", StringType()),
    StructField("family", StringType()),
    StructField("max_versions", IntegerType()),
])


def _replay_table(cmds: pd.DataFrame) -> pd.DataFrame:
    cmds = cmds.sort_values("admin_id", kind="stable")
    families: dict[str, int] | None = None
    out = []
    for admin_id, action, table, named, keep in zip(
        cmds["admin_id"], cmds["action"], cmds["table_name"], cmds["families"], cmds["max_versions"]
    ):
        named = [] if named is None else list(named)
        if action == "create":
            if families is not None:
                status = "exists"
            elif len(set(named)) != len(named):
                status = "error"
            else:
                families = {f: DEFAULT_MAX_VERSIONS for f in named}
                status = "created"
        elif action == "add_family":
            if families is None or len(set(named)) != len(named) or any(f in families for f in named):
                status = "error"
            else:
                keep = DEFAULT_MAX_VERSIONS if pd.isna(keep) else int(keep)
                families.update({f: keep for f in named})
                status = "added"
        elif action == "drop":
            status = "dropped" if families is not None else "missing"
            families = None
        else:
            status = "error"
        out.append(("outcome", int(admin_id), action, table, status, None, None))
    if families is not None:
        table = cmds["table_name"].iloc[0]
        for fam, keep in families.items():
            out.append(("family", None, None, table, None, fam, int(keep)))
    return pd.DataFrame(out, columns=[f.name for f in _REPLAY.fields])


def replay(admin_log: DataFrame) -> DataFrame:
    """Outcome rows (kind='outcome') and final family rows (kind='family') per table."""
    cols = admin_log.select("admin_id", "action", "table_name", "families", "max_versions")
    return cols.groupBy("table_name").applyInPandas(_replay_table, _REPLAY)


def outcomes(replayed: DataFrame) -> DataFrame:
    return replayed.where(F.col("kind") == "outcome").select("admin_id", "action", "table_name", "status")


def catalog(replayed: DataFrame) -> DataFrame:
    """(table_name, family, max_versions) of every table that exists at the end."""
    return replayed.where(F.col("kind") == "family").select("table_name", "family", "max_versions")

"""Plain-SQL statements of what several queries return, for DuckDB checks.

Each ``<name>.sql`` file in this folder states one result over the stored
tables (raw_logs, bucket_objects, ...).  A file may embed another as a
subquery with ``{{other_name}}``; a name without a file is a view that the
reader provides, such as the rows of feedback_with_lsql.  These are test
references; the Spark plans do not use them.
"""

from __future__ import annotations

import os
import re

_HERE = os.path.dirname(os.path.abspath(__file__))
_REF = re.compile(r"\{\{(\w+)\}\}")


def reference_sql(name: str) -> str:
    """The SQL text of ``name`` with embedded statements expanded."""
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as fh:
        text = fh.read()
    return _REF.sub(lambda m: "(\n" + reference_sql(m.group(1)) + "\n)" if m.group(1) in available()
                    else m.group(1), text)


def available() -> list[str]:
    """Names of all reference statements."""
    return sorted(f[:-4] for f in os.listdir(_HERE) if f.endswith(".sql"))

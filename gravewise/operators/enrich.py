"""Calling an outside client (registry lookup, OCR) over batches of rows.

``enrich`` runs the client inside ``mapInPandas``: every task hands Arrow
batches of its rows to the client, retries failed batches with a delay, and
records a result or an error per row.  The client is any function from a list of
row dicts to a list of (result, error) pairs of the same length.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame

Client = Callable[[list[dict]], list[tuple[str | None, str | None]]]


def enrich(df: DataFrame, client: Client, key_cols: list[str], input_cols: list[str],
           batch_size: int = 100, attempts: int = 4, delay_s: float = 2.0) -> DataFrame:
    """Rows of ``key_cols`` plus result, error and attempts used per row."""
    from gravewise.session import ship_package
    ship_package(df.sparkSession)
    key_schema = ", ".join(f"{f.name} {f.dataType.simpleString()}"
                           for f in df.schema.fields if f.name in key_cols)
    schema = f"{key_schema}, result string, error string, attempts int"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for start in range(0, len(pdf), batch_size):
                chunk = pdf.iloc[start:start + batch_size]
                rows = chunk[input_cols].to_dict("records")
                out, used, last_err = None, 0, None
                for used in range(1, attempts + 1):
                    try:
                        out = client(rows)
                        if len(out) != len(rows):
                            raise ValueError("client returned a different number of rows")
                        break
                    except Exception as exc:  # the client's failure is recorded per row
                        out, last_err = None, f"{type(exc).__name__}: {exc}"
                        if used < attempts:
                            time.sleep(delay_s)
                res = chunk[key_cols].copy()
                if out is None:
                    res["result"], res["error"] = None, last_err
                else:
                    res["result"] = [r for r, _ in out]
                    res["error"] = [e for _, e in out]
                res["attempts"] = used
                yield res

    return df.select(*dict.fromkeys(key_cols + input_cols)).mapInPandas(run, schema)

"""Small helpers that the corpus operators share."""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

import ledgerline
from ledgerline.sinks.tables import ensure_checkpoint_dir, write_table


def settle(df: DataFrame, name: str) -> DataFrame:
    """Write `df` once to the folder that all executors share and read it back.

    Work behind it is not repeated by later reads, and a lost executor costs
    no more than the tasks it was running.
    """
    return write_table(df, f"{ensure_checkpoint_dir(df.sparkSession).rstrip('/')}/{name}-{uuid.uuid4().hex}")


def ship_package() -> None:
    """Send this package to the executors, so that Python tasks can import it there."""
    context = SparkSession.active().sparkContext
    if not any("ledgerline-code" in f for f in context.listFiles):
        package = Path(ledgerline.__file__).parent
        target = os.path.join(tempfile.mkdtemp(prefix="ledgerline-"), "ledgerline-code")
        context.addPyFile(shutil.make_archive(target, "zip", package.parent, package.name))


def whole_groups(frames: Iterator[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """Cut a stream of frames sorted by `key` so that no group is split.

    Holds one group and one frame at a time, so memory follows the largest
    group, not the partition.
    """
    held: list[pd.DataFrame] = []
    for frame in frames:
        if frame.empty:
            continue
        keys = frame[key].to_numpy()
        if held and held[-1][key].iloc[-1] != keys[0]:
            yield pd.concat(held)
            held = []
        if keys[0] == keys[-1]:
            held.append(frame)
        else:  # all but the last group are whole
            last = len(keys) - int(np.argmax((keys != keys[-1])[::-1]))
            yield pd.concat([*held, frame.iloc[:last]])
            held = [frame.iloc[last:]]
    if held:
        yield pd.concat(held)


def group_bounds(keys: np.ndarray) -> Iterator[tuple[int, int]]:
    """Start and end of each run of equal keys."""
    if len(keys):
        cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        yield from zip([0, *cuts.tolist()], [*cuts.tolist(), len(keys)])

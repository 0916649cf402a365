"""Row validation rules applied at ingestion.

A row gets a comma-joined list of flags in a fixed order.  Missing dates,
negative energy or duration and physically impossible totals invalidate a
row; a missing pipeline id and a suspect zero reading only warn.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Readings above this many joules for one job are treated as glitches.
ENERGY_LIMIT_J = 1_000_000.0
# A zero reading on a job that ran longer than this many seconds is suspect.
SUSPECT_MIN_DURATION_S = 10.0

# Flag names, in the order they are reported.
FLAG_ORDER = ("missing_date", "missing_pipeline_id", "negative_energy",
              "negative_duration", "zero_energy_suspect", "energy_outlier")
INVALIDATING_FLAGS = ("missing_date", "negative_energy", "negative_duration", "energy_outlier")


def flag_conditions(date: Column, pipeline_id: Column, energy: Column,
                    duration: Column) -> dict[str, Column]:
    """Each flag as a boolean column; numbers are expected null-filled."""
    return {
        "missing_date": date.isNull(),
        "missing_pipeline_id": pipeline_id.isNull() | (pipeline_id == ""),
        "negative_energy": energy < 0,
        "negative_duration": duration < 0,
        "zero_energy_suspect": (energy == 0) & (duration > SUSPECT_MIN_DURATION_S),
        "energy_outlier": energy > ENERGY_LIMIT_J,
    }


def validation_columns(date: Column, pipeline_id: Column, energy: Column,
                       duration: Column) -> tuple[Column, Column]:
    """(validation_flags, is_valid) for one row."""
    conds = flag_conditions(date, pipeline_id, energy, duration)
    flags = F.array_compact(F.array(*[F.when(conds[name], F.lit(name)) for name in FLAG_ORDER]))
    invalid = None
    for name in INVALIDATING_FLAGS:
        invalid = conds[name] if invalid is None else (invalid | conds[name])
    return F.array_join(flags, ","), ~invalid

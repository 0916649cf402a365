"""Label normalisation as column expressions.

Sites type measurement sources, projects, categories and architectures by
hand.  These expressions map them to the canonical values the reports use.
All of them are plain Catalyst expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Measurement source spellings, after trimming and lower-casing.
EBPF_SPELLINGS = ("ebpf", "bpf")
PROCESS_SPELLINGS = ("process", "proc")

# Organisation prefix removed from repository names to form a project name.
ORG_PREFIX = "org_"

# Category inference at ingestion: first substring match on the lower-cased
# repository name wins, in this order.  "ml" is tested before "mlops", so an
# mlops repository becomes ML at ingestion.
INGEST_CATEGORY_RULES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("HPC", ("hpc",)),
    ("ML", ("ml", "ai", "llm")),
    ("MLOPS", ("mlops", "devops")),
    ("RL", ("verl",)),
)

# Category inference in the analysis tables: first match wins, in this order.
ANALYSIS_CATEGORY_RULES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("HPC", ("hpc", "biology", "picasso", "pipefunc")),
    ("RL", ("verl", "rl")),
    ("MLOPS", ("mlops", "devops")),
    ("ML", ("ml", "ai", "llm", "agent", "anomaly")),
)

# Category values that the analysis treats as "not given".
ANALYSIS_MISSING_CATEGORIES = ("", "NAN", "NONE", "UNKNOWN")

DEFAULT_ARCH = "x86_64"
UNKNOWN = "unknown"


def measurement_src(measurement: Column) -> Column:
    """ebpf/bpf -> ebpf, process/proc -> process, anything else -> unknown."""
    m = F.lower(F.trim(measurement))
    return (F.when(m.isin(*EBPF_SPELLINGS), F.lit("ebpf"))
             .when(m.isin(*PROCESS_SPELLINGS), F.lit("process"))
             .otherwise(F.lit(UNKNOWN)))


def strip_org(repo_name: Column, prefix: str = ORG_PREFIX) -> Column:
    """Repository name without a leading organisation prefix."""
    return F.when(repo_name.startswith(prefix),
                  F.substring(repo_name, len(prefix) + 1, 1 << 30)).otherwise(repo_name)


def _is_unset(value: Column) -> Column:
    t = F.trim(value)
    return value.isNull() | (t == "") | (t == "null")


def ingest_project(project_name: Column, repo_name: Column) -> Column:
    """A null, blank or literal 'null' project becomes the short repo name."""
    return F.when(_is_unset(project_name), strip_org(repo_name)).otherwise(project_name)


def category_from_repo(repo_name: Column,
                       rules: Sequence[tuple[str, Sequence[str]]]) -> Column:
    """First rule whose substring occurs in the lower-cased repo name."""
    r = F.lower(repo_name)
    expr = None
    for category, needles in rules:
        cond = None
        for needle in needles:
            c = r.contains(needle)
            cond = c if cond is None else (cond | c)
        expr = F.when(cond, F.lit(category)) if expr is None else expr.when(cond, F.lit(category))
    return F.coalesce(expr.otherwise(F.lit("UNKNOWN")), F.lit("UNKNOWN"))


def ingest_category(category: Column, repo_name: Column) -> Column:
    """Upper-case a given category, else infer it with the ingestion rules."""
    return F.when(_is_unset(category),
                  category_from_repo(repo_name, INGEST_CATEGORY_RULES)
                  ).otherwise(F.upper(F.trim(category)))


def analysis_category(category: Column, repo_name: Column) -> Column:
    """Keep a meaningful category, else infer it with the analysis rules."""
    up = F.upper(F.trim(category))
    missing = category.isNull() | up.isin(*ANALYSIS_MISSING_CATEGORIES)
    return F.when(missing, category_from_repo(repo_name, ANALYSIS_CATEGORY_RULES)).otherwise(up)


def analysis_project(project_name: Column, repo_name: Column) -> Column:
    """A null or blank project becomes the upper-cased short repo name."""
    blank = project_name.isNull() | (F.trim(project_name) == "")
    return F.when(blank, F.upper(strip_org(repo_name))).otherwise(project_name)


def default_arch(arch: Column) -> Column:
    """A null or blank architecture is taken as x86_64."""
    return F.when(arch.isNull() | (F.trim(arch) == ""), F.lit(DEFAULT_ARCH)).otherwise(arch)


def arch_code(arch: Column) -> Column:
    """1 for 64-bit ARM (aarch64, arm64), else 0."""
    return F.when(arch.isin("aarch64", "arm64"), F.lit(1)).otherwise(F.lit(0)).cast("bigint")


def msrc_code(src: Column) -> Column:
    """process 0, ebpf 1, anything else -1."""
    return (F.when(src == "process", F.lit(0)).when(src == "ebpf", F.lit(1))
             .otherwise(F.lit(-1)).cast("bigint"))

"""Nested documents: flattening structs and expanding box-score sections.

A box score is one row per game whose ``teams`` and ``players`` structs hold
arrays of records.  Everything here works *inside* the game's row (arrays
are zipped, matched and exploded with built-in higher-order functions), so
expanding box scores never shuffles: a game's sections are already
co-located in its row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType


def field_type(df: DataFrame, path: str) -> DataType:
    """Data type of a (possibly nested, dot-separated) field of ``df``."""
    dtype: DataType = df.schema
    for part in path.split("."):
        if not isinstance(dtype, StructType) or part not in dtype.fieldNames():
            raise ValueError(f"no field {path!r} in the input")
        dtype = dtype[part].dataType
    return dtype


def _array_or_empty(df: DataFrame, path: str) -> Column:
    dtype = field_type(df, path)
    if not isinstance(dtype, ArrayType):
        raise ValueError(f"{path!r} is not an array of records")
    return F.coalesce(F.col(path), F.array().cast(dtype))


def flatten_struct(df: DataFrame, column: str, sep: str = "_") -> DataFrame:
    """Replace a struct column by its leaves as top-level columns.

    Direct fields keep their own names; deeper leaves are named
    ``parent<sep>child``.  A null struct gives nulls in every leaf.  Raises
    when a leaf name clashes with an existing column.
    """
    dtype = field_type(df, column)
    if not isinstance(dtype, StructType):
        raise ValueError(f"{column!r} is not a struct")

    leaves: list[tuple[str, Column]] = []

    def walk(prefix: list[str], st: StructType) -> None:
        for f in st.fields:
            path = [*prefix, f.name]
            if isinstance(f.dataType, StructType):
                walk(path, f.dataType)
            else:
                expr = F.col(column)
                for p in path:
                    expr = expr.getField(p)
                leaves.append((sep.join(path), expr))

    walk([], dtype)
    rest = [c for c in df.columns if c != column]
    clashes = sorted({name for name, _ in leaves} & set(rest)) + sorted(
        {n for n, _ in leaves if [m for m, _ in leaves].count(n) > 1})
    if clashes:
        raise ValueError(f"flattening {column!r} repeats column names: {', '.join(clashes)}")
    return df.select(*rest, *[expr.alias(name) for name, expr in leaves])


def explode_section(docs: DataFrame, path: str, keys: Sequence[str] = ("game_id",),
                    position: str = "position") -> DataFrame:
    """One row per record of the array at ``path``, with its 0-based position.

    Null or empty arrays give no rows.
    """
    exploded = docs.select(*keys, F.posexplode(F.col(path)).alias(position, "_rec"))
    return exploded.select(*keys, F.col(position), "_rec.*")


def zip_sections(docs: DataFrame, paths: Sequence[str], names: Sequence[str] | None = None,
                 keys: Sequence[str] = ("game_id",)) -> DataFrame:
    """Align several record arrays of one document by position.

    Output row ``i`` holds the ``i``-th record of every array, as one struct
    column per array; it runs to the longest array, and shorter or null
    arrays give null records.  Records are never matched by content.
    """
    names = list(names or [p.split(".")[-1] for p in paths])
    arrays = [_array_or_empty(docs, p).alias(n) for p, n in zip(paths, names)]
    zipped = docs.select(*keys, F.posexplode(F.arrays_zip(*arrays)).alias("_pos", "_z"))
    return zipped.select(*keys, "_pos", *[F.col("_z").getField(n).alias(n) for n in names])


# Team sections of the advanced box score, in the order they are laid side by side.
TEAM_BOX_SECTIONS = ("explosiveness", "success_rates", "rushing", "ppa", "havoc",
                     "scoring_opportunities")


def team_box_score(docs: DataFrame, period: str = "total") -> DataFrame:
    """Six team sections of each game side by side, one flat row per position.

    Records are aligned by position only.  Explosiveness and PPA splits are
    reduced to their ``period`` field (``total`` or ``quarter1``..``quarter4``);
    success-rate splits stay structs.  ``team`` comes from success_rates.
    """
    z = zip_sections(docs, [f"teams.{s}" for s in TEAM_BOX_SECTIONS])
    ex, sr, ru, pp, hv, so = (F.col(s) for s in TEAM_BOX_SECTIONS)
    rushing_fields = [f for f in field_type(docs, "teams.rushing").elementType.fieldNames()
                      if f != "team"]
    scoring_fields = [f for f in field_type(docs, "teams.scoring_opportunities").elementType.fieldNames()
                      if f != "team"]
    return z.select(
        "game_id",
        ex["overall"][period].alias("overall_explosive"),
        sr["team"].alias("team"), sr["overall"].alias("overall"),
        sr["standard_downs"].alias("standard_downs"), sr["passing_downs"].alias("passing_downs"),
        *[ru[f].alias(f) for f in rushing_fields],
        pp["plays"].alias("plays_ppa"),
        pp["overall"][period].alias("overall_ppa"),
        pp["passing"][period].alias("passing_ppa"),
        pp["rushing"][period].alias("rushing_ppa"),
        hv["total"].alias("total"), hv["front_seven"].alias("front_seven"), hv["db"].alias("db"),
        *[so[f].alias(f) for f in scoring_fields],
    )


def player_box_score(docs: DataFrame) -> DataFrame:
    """Player PPA and usage records of each game merged on the player name.

    A full outer match computed inside each game's row: every PPA record
    pairs with each usage record of the same name (or with none), and usage
    records whose name has no PPA record are added alone.  Shared columns
    (team, position) come from the PPA record, so they are null for a
    usage-only player.
    """
    ppa = _array_or_empty(docs, "players.ppa")
    usage = _array_or_empty(docs, "players.usage")
    usage_type = field_type(docs, "players.usage").elementType
    ppa_type = field_type(docs, "players.ppa").elementType
    no_usage = F.lit(None).cast(usage_type)
    no_ppa = F.lit(None).cast(ppa_type)

    def partners(p: Column) -> Column:
        return F.filter(usage, lambda u: u["player"] == p["player"])

    with_ppa = F.flatten(F.transform(ppa, lambda p: F.when(
        F.size(partners(p)) > 0,
        F.transform(partners(p), lambda u: F.struct(p.alias("p"), u.alias("u"))),
    ).otherwise(F.array(F.struct(p.alias("p"), no_usage.alias("u"))))))
    usage_only = F.transform(
        F.filter(usage, lambda u: ~F.coalesce(F.exists(ppa, lambda p: p["player"] == u["player"]),
                                               F.lit(False))),
        lambda u: F.struct(no_ppa.alias("p"), u.alias("u")))
    pairs = docs.select("game_id", F.explode(F.concat(with_ppa, usage_only)).alias("m"))
    p, u = F.col("m.p"), F.col("m.u")
    usage_fields = [f for f in usage_type.fieldNames() if f not in ("player", "team", "position")]
    return pairs.select(
        "game_id",
        F.coalesce(p["player"], u["player"]).alias("player"),
        p["team"].alias("team"), p["position"].alias("position"),
        p["average"].alias("average"), p["cumulative"].alias("cumulative"),
        *[u[f].alias(f) for f in usage_fields],
    )


def tag_rows(df: DataFrame, **tags) -> DataFrame:
    """Stamp constant values on every row, replacing columns of the same name
    (e.g. the down and distance a batch of expected points was requested for)."""
    return df.withColumns({name: F.lit(value) for name, value in tags.items()})


def suffix_columns(df: DataFrame, suffix: str, keep: Sequence[str] = ()) -> DataFrame:
    """Append ``suffix`` to every column name except those in ``keep``."""
    return df.withColumnsRenamed({c: f"{c}{suffix}" for c in df.columns if c not in keep})


def extract_totals(df: DataFrame, columns: Sequence[str], period: str = "total") -> DataFrame:
    """Replace split structs (total, quarter1..quarter4) by one of their fields."""
    return df.withColumns({c: F.col(c).getField(period) for c in columns})


def first_wins_columns(df: DataFrame, drop: Sequence[str] = ()) -> DataFrame:
    """Drop the named columns, then keep only the first column of each
    repeated name.  Columns are picked by position, so names that would be
    ambiguous in Spark (repeats, or repeats differing only in case) resolve."""
    seen: set[str] = set()
    keep: list[int] = []
    for i, name in enumerate(df.columns):
        folded = name.lower()
        if name in drop or folded in seen:
            continue
        seen.add(folded)
        keep.append(i)
    tmp = [f"_c{i}" for i in range(len(df.columns))]
    renamed = df.toDF(*tmp)
    return renamed.select(*[F.col(tmp[i]).alias(df.columns[i]) for i in keep])


def align_players(left: DataFrame, right: DataFrame,
                  keys: Sequence[str] = ("game_id", "player")) -> DataFrame:
    """Full outer equi-join of two per-player record sets.

    Shared non-key columns come from ``left`` (first wins per column), so a
    player found only in ``right`` has nulls there; key columns are always
    set.  For records that live in the same document, prefer
    :func:`player_box_score`, which matches inside each row without a shuffle.
    """
    keys = list(keys)
    right_only = [c for c in right.columns if c not in left.columns]
    j = left.alias("l").join(right.alias("r"), keys, "full")
    return j.select(*keys, *[F.col(f"l.{c}") for c in left.columns if c not in keys],
                    *[F.col(f"r.{c}") for c in right_only])

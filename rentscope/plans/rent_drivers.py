"""What a unit's size, floor, age and type add to its market rent, by least squares.

The units are reduced on Spark to sums of products per pair of unit and
property type.  These few rows hold all that the normal equations need, so
the equations are solved on the driver, whatever the number of units.
"""

from __future__ import annotations

from datetime import date
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentscope import constants as K
from rentscope.sources.tables import Tables

NUMBERS = ["sqft", "floor", "age"]
# A direction counts as undetermined if its share of the scaled equations is below this.
NO_WEIGHT = 1e-11
RESULT = "term string, level string, effect double, std_error double, units bigint"


def rent_drivers(tables: Tables, as_of: date = K.DEFAULT_AS_OF) -> DataFrame:
    """Per term of the model, its effect on the monthly market rent and that effect's standard error.

    Types are matched as stored; the first of each kind is the base, with effect 0 and no row.  Effects that the units
    don't determine are null.  Sums are exact decimals, so the order of rows doesn't matter.
    """
    years = tables.properties.select("property_id", "property_type", (F.lit(as_of.year) - F.col("year_built")).alias("age"))
    units = (tables.units.filter(F.col("market_rent").isNotNull() & (F.col("sqft") > 0)).join(years, "property_id")
             .select("unit_type", "property_type", F.lit(1).alias("one"), *NUMBERS, F.col("market_rent").alias("rent")))
    pairs = list(combinations_with_replacement(["one", *NUMBERS, "rent"], 2))
    exact = lambda name: F.col(name).cast("decimal(18,4)")
    sums = units.groupBy("unit_type", "property_type").agg(
        *[F.sum(exact(a) * exact(b)).cast("double").alias(f"{a}*{b}") for a, b in pairs]).collect()
    rows = _solved(sums, pairs) if sums else []
    return tables.units.sparkSession.createDataFrame(rows, RESULT)


def _solved(sums: list, pairs: list[tuple[str, str]]) -> list[tuple]:
    types = {kind: sorted({row[kind] for row in sums}, key=lambda t: t.encode())[1:] for kind in ("unit_type", "property_type")}
    terms = [("intercept", ""), *[(name, "") for name in NUMBERS], *[(kind, t) for kind in types for t in types[kind]]]
    products, rents, squares = np.zeros((len(terms), len(terms))), np.zeros(len(terms)), 0.0
    for row in sorted(sums, key=lambda r: (r["unit_type"].encode(), r["property_type"].encode())):
        value = {pair: row[f"{pair[0]}*{pair[1]}"] for pair in pairs}
        value |= {(b, a): total for (a, b), total in value.items()}
        # Within the group every type's column is 1 or 0.
        part = [name if name in NUMBERS else "one" if name == "intercept" or row[name] == level else None for name, level in terms]
        used = [i for i, name in enumerate(part) if name]
        products[np.ix_(used, used)] += [[value[part[i], part[j]] for j in used] for i in used]
        rents[used] += [value[part[i], "rent"] for i in used]
        squares += value["rent", "rent"]
    units = int(products[0, 0])
    scale = np.sqrt(np.maximum(np.diag(products), 1e-300))
    weights, directions = np.linalg.eigh(products / np.outer(scale, scale))
    real = weights > NO_WEIGHT * weights.max()
    inverse = (directions[:, real] / weights[real]) @ directions[:, real].T / np.outer(scale, scale)
    effects = inverse @ rents
    determined = np.abs(directions[:, ~real]).max(axis=1, initial=0) < 1e-6
    freedom = units - int(real.sum())
    spread = max(squares - effects @ rents, 0.0) / freedom if freedom > 0 else None
    return [(term, level, float(effects[i]) if determined[i] else None,
             float(np.sqrt(spread * inverse[i, i])) if determined[i] and spread is not None else None, units)
            for i, (term, level) in enumerate(terms)]

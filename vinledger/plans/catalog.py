"""Product catalog: flattening and validation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vinledger.functions import patterns
from vinledger.plans import sql_fragments as sqlf
from vinledger.sinks.parts import part_clean_and_bad

# Flat catalog columns and the nested field each comes from.
CATALOG_COLUMNS = [
    ("id", "id"),
    ("sku", "code"),
    ("product_category_id", "product_category.id"),
    ("product_category_name", "product_category.name"),
    ("region_id", "region.id"),
    ("region_name", "region.name"),
    ("country_id", "region.country.id"),
    ("country_name", "region.country.name"),
    ("sub_varietal_id", "sub_varietal.id"),
    ("sub_varietal_name", "sub_varietal.name"),
    ("brand_id", "brand.id"),
    ("brand_name", "brand.name"),
    ("abv", "attribute_json.abv"),
    ("bottle_ml", "attribute_json.bottle_ml"),
    ("year", "attribute_json.year"),
    ("age", "attribute_json.age"),
    ("grape_variety", "attribute_json.grape_variety"),
    ("grain_variety", "attribute_json.grain_variety"),
    ("blend", "attribute_json.blend"),
    ("barrel_type", "attribute_json.barrel_type"),
]

# Catalog attributes carried into the ledger, in ledger order.
LEDGER_CATALOG_COLUMNS = [name for name, _ in CATALOG_COLUMNS if name not in ("id", "sku")]


def sku_catalog_flat(skus: DataFrame) -> DataFrame:
    """One row per catalog entry, nested fields flattened into 20 named columns."""
    return skus.select(*[F.col(src).alias(name) for name, src in CATALOG_COLUMNS])


def catalog_validation(skus: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Write clean and flagged products below ``folder``; returns the clean ones and the problems.

    The second has one row per (product id, problem) that holds.  Problems: duplicate_code, blank_edges, bad_code_form, category_mismatch,
    missing_attribute.  The duplicate check is a grouped count on the code;
    the others are row-level predicates.
    """
    counts = skus.groupBy("code").agg(F.count(F.lit(1)).alias("n_code"))
    prefix = F.regexp_extract("code", r"^(WINE|WHKY|BRBN)-", 1)
    implied = F.create_map(*[x for k, v in patterns.CATEGORY_BY_PREFIX.items()
                             for x in (F.lit(k), F.lit(v))])[prefix]
    category = F.col("product_category.name")
    checks = [
        ("duplicate_code", F.col("n_code") > 1),
        ("blank_edges", F.col("code").rlike(r"(?U)^\s|\s$")),
        ("bad_code_form", ~F.col("code").rlike(patterns.CATALOG_CODE)),
        ("category_mismatch", (prefix == "") | category.isNull()
         | implied.isNull() | (implied != category)),
        ("missing_attribute", F.col("attribute_json.abv").isNull()
         | F.col("attribute_json.bottle_ml").isNull()),
    ]
    problems = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]),
        lambda p: p.isNotNull())
    checked = skus.join(counts, "code", "left").select(*skus.columns, problems.alias("problems"))
    clean, bad = part_clean_and_bad(checked, folder, F.size("problems") > 0)
    return clean.select(*skus.columns), bad.select("id", "code", F.explode("problems").alias("problem"))


# Reference SQL (DuckDB) stating what ``sku_catalog_flat`` returns.
SKU_CATALOG_FLAT_SQL = "WITH" + sqlf.CATALOG_CTE + "\nSELECT * FROM catalog"

CATALOG_VALIDATION_SQL = r"""
WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY code) AS n_code,
           regexp_extract(code, '^(WINE|WHKY|BRBN)-', 1) AS prefix
    FROM skus),
checked AS (
    SELECT id, code, [
        CASE WHEN n_code > 1 THEN 'duplicate_code' END,
        CASE WHEN regexp_matches(code, '^[""" + sqlf.WS + r"""]|[""" + sqlf.WS + r"""]$')
             THEN 'blank_edges' END,
        CASE WHEN NOT regexp_matches(code, '^(WINE|WHKY|BRBN)-[A-Z]{3}-[0-9]+$')
             THEN 'bad_code_form' END,
        CASE WHEN prefix = '' OR product_category.name IS NULL
                  OR product_category.name <> CASE prefix WHEN 'WINE' THEN 'Wine'
                                                          WHEN 'WHKY' THEN 'Whisky'
                                                          WHEN 'BRBN' THEN 'Bourbon' END
             THEN 'category_mismatch' END,
        CASE WHEN attribute_json.abv IS NULL OR attribute_json.bottle_ml IS NULL
             THEN 'missing_attribute' END] AS problems
    FROM counted)
SELECT id, code, problem FROM (SELECT id, code, unnest(problems) AS problem FROM checked)
WHERE problem IS NOT NULL"""

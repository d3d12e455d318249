"""Deduplicate the accounts feed, keeping the latest record for each account."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskengine.functions.labels import legal_form_code
from riskengine.operators.ranking import ascending, deduplicate_by_key

KEY = ("account_number",)
DETAIL_COLUMNS = ("bank_id", "bank_name", "entity_id", "entity_name", "entity_type")
COLUMNS = (*KEY, *DETAIL_COLUMNS, "entity_type_encoded")


def faults() -> dict[str, Column]:
    """Return data quality violation conditions. Matching accounts are reported, not dropped."""
    return {
        "null_account": F.col("account_number").isNull(),
        "null_bank_name": F.col("bank_name").isNull(),
    }


def clean(raw: DataFrame) -> DataFrame:
    """Build silver accounts. The legal form comes from `entity_name`, as `entity_type` is often null."""
    latest_df = deduplicate_by_key(
        raw, KEY, [F.desc("ingestion_timestamp"), *ascending(*DETAIL_COLUMNS)]
    )
    trimmed_cols = {
        name: F.trim(name) for name in ("bank_name", "entity_name", "entity_type")
    }
    return latest_df.withColumns(
        {**trimmed_cols, "entity_type_encoded": legal_form_code(F.col("entity_name"))}
    ).select(*COLUMNS)

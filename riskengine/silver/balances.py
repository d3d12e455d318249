"""Clean the mobile-money feed, which includes sender and recipient balances."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskengine import policy
from riskengine.functions.labels import mapped
from riskengine.functions.numbers import (
    finite_or_null,
    is_positive_amount,
    is_true,
    round_half_up,
)
from riskengine.operators.ranking import ascending, deduplicate_by_key

KEY = ("step", "name_orig", "name_dest", "amount")
BALANCE_COLUMNS = (
    "old_balance_orig",
    "new_balance_orig",
    "old_balance_dest",
    "new_balance_dest",
)
DETAIL_COLUMNS = ("txn_type", *BALANCE_COLUMNS, "is_fraud", "is_flagged_fraud")

STEPS_PER_DAY = 24


def clean(raw: DataFrame) -> DataFrame:
    """Build silver mobile-money transactions and flag sender balance discrepancies."""
    amount = F.col("amount")
    step = F.col("step")
    txn_type = F.col("txn_type")
    valid_df = raw.filter(is_positive_amount(amount))
    # Clamp to the minimum: floating-point error can push the mean of identical amounts below it.
    mean_amount = valid_df.select(F.greatest(F.avg(amount), F.min(amount))).scalar()
    old_orig, new_orig, old_dest, new_dest = map(F.col, BALANCE_COLUMNS)
    balance_gap = round_half_up(
        old_orig - amount - new_orig, 2, F.abs(old_orig) + amount
    )
    type_codes = {name: code for code, name in enumerate(policy.MOBILE_TYPES)}
    return (
        deduplicate_by_key(
            valid_df.select(*KEY, *DETAIL_COLUMNS), KEY, ascending(*DETAIL_COLUMNS)
        )
        .withColumns({name: finite_or_null(F.col(name)) for name in BALANCE_COLUMNS})
        .withColumns(
            {
                "day_of_simulation": F.floor(step / STEPS_PER_DAY).cast("int"),
                "hour_of_simulation": F.pmod(step, STEPS_PER_DAY),
                "type_encoded": mapped(txn_type, type_codes),
                "balance_gap": balance_gap,
                "balance_diff_orig": round_half_up(new_orig - old_orig, 2, old_orig),
                "balance_diff_dest": round_half_up(new_dest - old_dest, 2, old_dest),
                "is_balance_discrepancy": balance_gap != 0,
                "risk_flag": is_true(
                    txn_type.isin(*policy.OUTGOING_MOBILE_TYPES)
                    & (amount > mean_amount)
                ),
            }
        )
    )

"""Withdrawing faulty loan files after their load.

Bronze batches are never rewritten: the paths of withdrawn files go into a
table of their own, and every read of the bronze loans leaves their lines out,
also if that empties a whole batch.  Silver and gold are then corrected.  Of
the loan features only the groups that lost a loan are worked out again from
the loans left, since a minimum or maximum can't be subtracted.

Bookmarks stay, so the files don't come back with later loads.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from ..operators.features import feature_state, features_from_state
from ..operators.joins import broadcast_if_small, same_keys
from ..schemas import FEATURES
from ..sources.lake import stored
from .gold import loan_detail
from .medallion import WITHDRAWN_FILES, Medallion

# Feature group columns that a loan itself has.
LOAN_KEYS = ["date", "payment_period", "currency_type", "evaluation_channel"]


def withdraw_loan_files(flow: Medallion, path_part: str) -> int:
    """Withdraw all loaded loan files whose path contains ``path_part``; returns how many.

    Files withdrawn before don't count, so a second call changes nothing.  A
    call that dies half-way leaves gold older than the table of withdrawn
    files; the next call or load then rebuilds silver and gold.
    """
    lake = flow.lake
    files = flow.table("transactions_bz").where(F.col("InputFile").contains(path_part)).select("InputFile").distinct()
    files = broadcast_if_small(files)
    found = files.count()
    if not found or not flow.up_to_date():
        if found:
            _record(flow, files)
        if lake.exists("transactions_bz") and not flow.up_to_date():
            flow.load_silver()
            flow.load_gold()
        return found

    before = lake.pinned("transactions_sl")
    touched = stored(before.join(files, "InputFile", "left_semi").select(*LOAN_KEYS).distinct(), "touched-groups")
    features, risk = lake.pinned("feature_loan_trx"), flow.table("driver_sl")
    _record(flow, files)
    lake.overwrite("transactions_sl", before.join(files, "InputFile", "left_anti").select(*before.columns))
    lake.overwrite("aggLoanTrx", loan_detail(lake.read("transactions_sl"), risk))
    touched = broadcast_if_small(touched)
    detail = lake.read("aggLoanTrx")
    left = detail.join(touched, same_keys(detail, touched, LOAN_KEYS), "left_semi")
    again = features_from_state(feature_state(left)).select(*FEATURES)
    untouched = features.join(touched, same_keys(features, touched, LOAN_KEYS), "left_anti").select(*FEATURES)
    lake.overwrite("feature_loan_trx", untouched.unionByName(again))
    return found


def _record(flow: Medallion, files) -> None:
    flow.lake.create_or_merge(WITHDRAWN_FILES, files, lambda known, new: known.unionByName(new))

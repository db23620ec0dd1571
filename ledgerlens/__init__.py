"""ledgerlens: company financial-statement analytics on Apache Spark.

Statements arrive as long rows (one value per company, line item and period)
or as wide landed lines (one line per item with a list of period cells). The
library reshapes them, audits which line items compare across companies,
validates and loads typed facts, serves them in one view and computes the
dashboard reports, data-quality checks and peer analyses on top.

Every public function takes and returns Spark DataFrames; jobs that touch
storage take their paths as arguments.
"""

from ledgerlens.session import build_session, work_dir
from ledgerlens.sources.tables import FinTables

__all__ = ["FinTables", "build_session", "work_dir"]

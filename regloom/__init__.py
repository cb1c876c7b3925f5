"""PySpark jobs that assemble and audit a statistical business register.

Each period the feed of legal units is matched to the stored register,
missing enterprises and units are created with reproducible ids, PAYE and
VAT extracts are turned into employment and turnover measures, regions are
assigned from postcodes, the unit link graph is rebuilt and the result is
checked and published as Parquet.  ``regloom.jobs`` holds one entry point per
job; ``regloom.plans.period.PeriodPlan`` wires the whole period.
"""

"""Commerce and supply-chain analytics on Spark DataFrames.

Operators in ``kitledger.operators`` take and return DataFrames; the report
functions in ``kitledger.plans`` read a folder of Parquet tables and compose
those operators into the jobs a data team runs (demand, bills of materials,
inventory, costing, fulfilment, forecasts and customer support).
"""

__version__ = "0.1.0"

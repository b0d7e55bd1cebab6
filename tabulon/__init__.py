"""tabulon: Spark-native analytics jobs for sales, freight, demand, prices, baskets, text, media and fraud data.

Every job is a plain function over DataFrames (or over a folder of input tables) that declares its plan with
the DataFrame API and leaves physical planning to Catalyst and adaptive query execution.
"""

__all__ = ["session"]

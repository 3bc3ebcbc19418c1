"""cardlens: Spark-native analytics for labelled card transactions.

The package converts multi-currency card payments to US dollars at each
day's rate, profiles data quality, breaks fraud rates down by segment,
describes distributions and correlations, screens payments with rules,
builds per-transaction features, trains MLlib models and scores a message
feed with Structured Streaming.  Every operator is a function from
DataFrames to a DataFrame; nothing collects fact rows to the driver.
"""

"""jobmart: a Spark-native warehouse builder for job-posting exports.

The library turns dirty CSV/Parquet exports of job postings into a checked
dimensional warehouse (staging, intermediate models, dimensions, a fact and a
bridge table), profiles the raw export, runs declarative data checks and
answers analytical questions over the marts. Everything is expressed with the
public DataFrame API so that Catalyst plans it and Spark distributes it.

Packages:
    functions  -- Column -> Column building blocks (cleaning rules, keys, grammars)
    operators  -- DataFrame -> DataFrame building blocks (dedup, explode, checks, ...)
    sources    -- readers, writers and resumable loads
    plans      -- the warehouse models and the jobs composed from them
    streaming  -- Structured Streaming ingestion of later deliveries
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]

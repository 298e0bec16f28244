"""farebox: Spark analytics for bus-ticket purchase data.

The package loads raw purchase records into a checked star schema, derives
customer and route purchase sequences, fits survival and logistic models as
distributed Spark jobs, and scores repurchase and event interest.

Layout:
    sources    readers and writers for the input tables and outputs
    functions  column expressions (parsing, calendar, lookups, hashing)
    operators  DataFrame -> DataFrame building blocks
    models     Cox proportional hazards and L2 logistic regression
    plans      end-to-end jobs, one function per query
    streaming  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"

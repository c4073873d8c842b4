"""dataloom: data products for a card-issuing bank, built as Spark DataFrame jobs.

The package turns raw bank feeds (customers, cards, merchants, card
authorizations and their code tables) into governed data products:

* ``sources``    - reading landing files and feeds, format conversion, incremental
                   and partition-replacing writes, lookup loads, inventories.
* ``functions``  - column expressions (dates, text rules, geohash, AES-GCM tokens).
* ``operators``  - reusable DataFrame operators (joins that survive skew,
                   deduplication, spatial join, key issue, quality rules, profiling).
* ``plans``      - the bank's products, quality suites, daily jobs and governance tables.
* ``streaming``  - Structured Streaming versions of the incremental loads.

Every operator is an ordinary DataFrame transformation; Spark plans and runs it.
"""

__version__ = "0.1.0"

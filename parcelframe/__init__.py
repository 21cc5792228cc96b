"""parcelframe: Spark-native feature engineering and valuation for commercial-property deals.

The library turns raw deal items, land-price indices, building-register records, geocoding
answers and points of interest into a valuation-ready feature table, and trains, evaluates
and serves unit-price models with MLlib. Every job is a composition of DataFrame / SQL
operators, so Catalyst plans it and the work runs distributed.

Layout
------
functions   null-safe column expressions (parsing, rounding, distances, hashes)
sources     table loading and parsing of raw JSON / XML payloads
operators   table-to-table building blocks (cleaning, joins, imputation, encoding, spatial)
plans       end-to-end jobs over a folder of input tables, one function per report or table
streaming   Structured Streaming versions of ingest and scoring
"""

from parcelframe.session import get_session

__all__ = ["get_session"]

"""tracklake: a Spark-native lake for music playlist data.

Landed playlist documents and audio lookups are flattened, enriched and
loaded into a bronze table that only ever grows; silver, a track fact
table, an artist dimension and a flat CSV export are derived from it.
Every operator is a DataFrame transformation over many playlists at once.
"""

__all__ = ["config", "schemas"]

"""tidewater: Spark-native analytics for Q&A-site activity data.

Posts, votes and users arrive as JSON messages on topics; questions and
comments sit in warehouse tables; exports come as JSON-lines files.  The
package offers DataFrame -> DataFrame operators that work on batch and
streaming inputs alike, plus ready-made jobs (``tidewater.plans``) that bind
them to concrete tables.
"""

__version__ = "0.1.0"

"""lurescope: Spark jobs for security-awareness email drill analytics.

Staff receive simulated attack emails and click, report or ignore them.  The
package turns the raw event deliveries into current events, feature tables,
group and employee risk summaries, text theme scores, model scores, guidance
and question routing.  Every job is a lazy DataFrame plan; nothing is
collected to the driver except small, size-checked lookup tables.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"

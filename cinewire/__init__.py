"""cinewire: ratings and news-article analytics as Spark DataFrame jobs.

Two families of jobs share one library:

* ratings: demographic statistics, top-rated movies, favourite genres per
  cohort, item-to-item similarity, train/test splits and a data-set profile;
* news: feed unpacking, keyword selection, HTML body extraction, text
  cleaning, word-list sentiment scoring, keyed upserts, run logs and reports.

Every operator is a function from DataFrames to DataFrames, written with
built-in Spark expressions so Catalyst can prune, push down and pipeline it.
The only Python that runs inside tasks is the HTML body extractor.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"

"""topicpulse: sentiment of trending topics, computed as Spark jobs.

The package turns stored trending-list and search pages, a labelled text
corpus and a landed score stream into tables:

* ``sources``   readers that turn raw inputs (corpus lines, stop words, HTML
                pages, stream records, CSV snapshots) into typed rows, with a
                rejects table for every input that can be malformed;
* ``functions`` Column expressions (text cleaning, tokenizing, JSON payload
                codecs, score labels) that stay inside the JVM;
* ``operators`` DataFrame -> DataFrame jobs: text preprocessing, the
                multinomial Naive Bayes model as aggregates, evaluation
                metrics, topic ranking, sliding windows and leaderboards;
* ``plans``     end-to-end jobs over a folder of tables, one per report;
* ``streaming`` Structured Streaming versions of the live jobs.
"""

__version__ = "0.1.0"

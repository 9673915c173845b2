"""cellvote: k-nearest-neighbour classification and model evaluation on Spark.

Ingests messy delimited, workbook and key-value deliveries of graded cytology
samples, cleans and de-duplicates them, splits them with eight validation
strategies, scales features per fold without leakage, classifies with an exact
k-nearest-neighbour join and reports confusion counts, rates, ROC/AUC and the
best k. Every step is a DataFrame-to-DataFrame function.
"""

__version__ = "0.1.0"

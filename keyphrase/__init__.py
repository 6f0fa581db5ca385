"""keyphrase: key-phrase scoring of large n-gram count collections on Spark.

Bigrams are scored for *phraseness* (do the two words occur together more often than
independence predicts?) and *informativeness* (is the bigram more typical of a foreground
slice of the corpus than of the rest?), with add-one smoothed probabilities and pointwise
KL divergence. Every step is a DataFrame function built from Spark SQL expressions.
"""

__version__ = "0.1.0"

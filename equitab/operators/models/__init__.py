"""Binary classifiers used by the audits.

Every model follows one small protocol: ``fit(train, features, label)``
returns a fitted object whose ``predict(df)`` adds an integer
``prediction`` column (0 or 1) to any DataFrame that carries the feature
columns.  Training data never leaves the cluster; only model parameters
(coefficients, trees, per-class moments, per-bin stump tables, random
feature weights) are held by the driver.
"""

from equitab.operators.models.base import Classifier, FittedClassifier

__all__ = ["Classifier", "FittedClassifier"
           
           ]

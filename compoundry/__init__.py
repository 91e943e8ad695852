"""compoundry: Spark jobs that clean, score, publish and analyse compound measurements."""

__version__ = "0.1.0"

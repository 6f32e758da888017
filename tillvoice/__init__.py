"""Net promoter analytics for a retail chain's store surveys, on Apache Spark."""

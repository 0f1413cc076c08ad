"""Models trained on Spark. Each is applied only to data outside its training set."""

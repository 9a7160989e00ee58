"""cadenza: Spark jobs that query, check and maintain a music catalogue and a client directory."""

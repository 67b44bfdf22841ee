"""IP address and account activity analyses for security investigations and access reviews."""

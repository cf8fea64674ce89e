"""Jobs composed from the operators: warehouse loads, reports, audits."""

"""DataFrame operators: element rules, first-arrival resolution, reports, audits, sketches."""

"""Plans: wiring of operators into the back-office jobs."""

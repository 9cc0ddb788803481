SELECT * FROM gate_decisions

"""Course affinity analysis based on shared buyers and viewers."""

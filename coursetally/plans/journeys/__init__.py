"""User journey analysis: sessions, navigation, funnels and view-to-purchase conversion."""

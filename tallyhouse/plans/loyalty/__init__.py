"""Food shop loyalty programme analytics: spend, visits, favourite items, points and membership."""

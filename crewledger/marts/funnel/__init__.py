"""The recruiting funnel: registered, applied, screened, qualified, ready and finally paid."""

from meteolake.llm.cli import main

raise SystemExit(main())
